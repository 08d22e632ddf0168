"""Batch embedding plumbing. The real encoder is not installed here, so these tests
use a made-up deterministic stand-in encoder passed explicitly; it checks batching and
wiring, not embedding quality."""

import hashlib

import numpy as np
import pytest

from starloom.operators.embedding import EncoderUnavailable, embed_column, model_dir
from starloom.schemas import SEARCH_REQUESTS_SCHEMA


def stand_in_factory():
    def encode(texts):
        out = []
        for t in texts:
            seed = int(hashlib.md5(t.encode()).hexdigest()[:8], 16)
            v = np.random.default_rng(seed).normal(size=384)
            out.append(v / np.linalg.norm(v))
        return np.array(out, dtype=np.float32)

    return encode


def test_missing_model_fails_clearly(spark):
    with pytest.raises(EncoderUnavailable):
        model_dir(spark, None)
    with pytest.raises(EncoderUnavailable):
        model_dir(spark, "/nonexistent-encoder-folder")


def test_same_text_same_vector_whatever_the_partitioning(spark):
    words = [("sun",), ("rocket",), ("planet",), ("light",), ("happiness",), ("sun",), (None,), ("",)]
    df = spark.createDataFrame(words, "text string")
    a = {r["text"]: r["vec"] for r in df.repartition(1).select("text", embed_column("text", stand_in_factory).alias("vec")).collect()}
    b = {r["text"]: r["vec"] for r in df.repartition(5).select("text", embed_column("text", stand_in_factory).alias("vec")).collect()}
    assert a == b and a[None] is None and len(a["sun"]) == 384


def test_onnx_encoder_path_with_a_tiny_made_up_model(spark):
    import tempfile

    from starloom.operators.embedding import onnx_encoder_factory
    from tests import tiny_encoder

    folder = tempfile.mkdtemp(prefix="encoder-")
    table = tiny_encoder.write(folder)
    factory = onnx_encoder_factory(model_dir(spark, folder))
    texts = ["sun", "rocket planet light", "happiness", "unknown words here", "", "sun"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(2)
    got = {r["text"]: np.asarray(r["vec"], dtype=np.float64) for r in df.select("text", embed_column("text", factory).alias("vec")).collect()}
    for t in texts:
        assert got[t].shape == (384,)
        assert np.allclose(got[t], tiny_encoder.expected(table, t), atol=1e-5)
        assert abs(np.linalg.norm(got[t]) - 1.0) < 1e-5
