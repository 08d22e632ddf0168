"""Batch sentence embedding with the all-MiniLM-L6-v2 encoder.

The encoder runs inside an iterator pandas UDF: each Python worker builds it once
and encodes Arrow batches of texts, instead of constructing a model per word.
The model is read from an ONNX export of all-MiniLM-L6-v2 (``model.onnx``) and its
tokenizer (``tokenizer.json``) in a folder named by ``spark.starloom.encoder.dir``
or passed explicitly. When they are missing the job fails with
:class:`EncoderUnavailable`; no other encoder is ever substituted.

Inference follows the published model: WordPiece input cut at 256 tokens, mean
pooling over the attention mask, unit-length output of 384 floats. Each text is
padded to a length that depends only on its own token count, so its vector does not
depend on which other texts share its batch.
"""

from __future__ import annotations

import importlib.util
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import EMBEDDING_DIM
from starloom.session import ship_package

MODEL_NAME = "all-MiniLM-L6-v2"
MAX_TOKENS = 256
ENCODER_DIR_CONF = "spark.starloom.encoder.dir"
_PAD_STEP = 16

Encoder = Callable[[list[str]], np.ndarray]
EncoderFactory = Callable[[], Encoder]


class EncoderUnavailable(RuntimeError):
    """The sentence encoder's files cannot be found or loaded."""


def model_dir(spark: SparkSession | None = None, path: str | None = None) -> str:
    """The folder holding the encoder, checked on the driver before any task starts."""
    if path is None and spark is not None:
        path = spark.conf.get(ENCODER_DIR_CONF, None)
    if not path:
        raise EncoderUnavailable(
            f"no {MODEL_NAME} encoder configured: set {ENCODER_DIR_CONF} to a folder holding "
            "model.onnx and tokenizer.json"
        )
    missing = [f for f in ("model.onnx", "tokenizer.json") if not os.path.exists(os.path.join(path, f))]
    if missing:
        raise EncoderUnavailable(f"{MODEL_NAME} encoder folder {path} lacks {missing}")
    absent = [m for m in ("onnxruntime", "tokenizers") if importlib.util.find_spec(m) is None]
    if absent:
        raise EncoderUnavailable(f"the {MODEL_NAME} encoder needs {absent}")
    return path


def onnx_encoder_factory(path: str) -> EncoderFactory:
    """A factory building the ONNX encoder in the worker that calls it."""

    def build() -> Encoder:
        import onnxruntime as ort
        from tokenizers import Tokenizer

        tok = Tokenizer.from_file(os.path.join(path, "tokenizer.json"))
        tok.enable_truncation(MAX_TOKENS)
        tok.no_padding()
        session = ort.InferenceSession(os.path.join(path, "model.onnx"), providers=["CPUExecutionProvider"])
        wanted = {i.name for i in session.get_inputs()}

        def encode(texts: list[str]) -> np.ndarray:
            out = np.zeros((len(texts), EMBEDDING_DIM), dtype=np.float32)
            encs = tok.encode_batch(texts)
            by_len: dict[int, list[int]] = {}
            for i, e in enumerate(encs):
                padded = -(-len(e.ids) // _PAD_STEP) * _PAD_STEP
                by_len.setdefault(padded, []).append(i)
            for length, rows in by_len.items():
                ids = np.zeros((len(rows), length), dtype=np.int64)
                mask = np.zeros((len(rows), length), dtype=np.int64)
                for j, i in enumerate(rows):
                    n = len(encs[i].ids)
                    ids[j, :n] = encs[i].ids
                    mask[j, :n] = 1
                feeds = {"input_ids": ids, "attention_mask": mask, "token_type_ids": np.zeros_like(ids)}
                hidden = session.run(None, {k: v for k, v in feeds.items() if k in wanted})[0]
                m = mask[:, :, None].astype(np.float32)
                pooled = (hidden * m).sum(axis=1) / np.clip(m.sum(axis=1), 1e-9, None)
                norms = np.linalg.norm(pooled, axis=1, keepdims=True)
                out[rows] = pooled / np.clip(norms, 1e-12, None)
            return out

        return encode

    return build


def embed_column(text: str | Column, factory: EncoderFactory) -> Column:
    """An ``array<float>`` column: the encoder's vector of each text (NULL for NULL)."""
    ship_package()

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = factory()
        for texts in batches:
            present = texts.notna().to_numpy()
            result = [None] * len(texts)
            if present.any():
                vecs = encode(texts[present].tolist())
                for pos, vec in zip(np.flatnonzero(present), vecs):
                    result[pos] = vec.astype(np.float32)
            yield pd.Series(result)

    c = F.col(text) if isinstance(text, str) else text
    return F.pandas_udf(run, "array<float>")(c)


def resolve_factory(spark: SparkSession, factory: EncoderFactory | None = None, path: str | None = None) -> EncoderFactory:
    """The given encoder factory, else the ONNX encoder from the configured folder."""
    if factory is not None:
        return factory
    return onnx_encoder_factory(model_dir(spark, path))


def embed_distinct(texts: DataFrame, text_col: str, factory: EncoderFactory) -> DataFrame:
    """``(text, vec)`` for every distinct non-null text; each text is encoded once."""
    distinct = texts.select(text_col).filter(F.col(text_col).isNotNull()).distinct()
    return distinct.select(F.col(text_col).alias("text"), embed_column(text_col, factory).alias("vec"))
