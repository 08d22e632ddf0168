"""A made-up miniature encoder for tests: a tokenizer with a handful of words and an
ONNX graph that looks up one random 384-float row per token. It has the inputs and
output of a sentence-encoder export, so the real loading, batching, padding and
pooling code runs against it; its vectors mean nothing."""

import os

import numpy as np

WORDS = ["sun", "rocket", "planet", "light", "happiness", "star"]
SPECIAL = ["[PAD]", "[UNK]", "[CLS]", "[SEP]"]
DIM = 384


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        low, n = n & 0x7F, n >> 7
        out.append(low | (0x80 if n else 0))
        if not n:
            return bytes(out)


def _field(num: int, value) -> bytes:
    if isinstance(value, int):
        return _varint(num << 3) + _varint(value)
    data = value.encode() if isinstance(value, str) else value
    return _varint((num << 3) | 2) + _varint(len(data)) + data


def _value_info(name: str, elem_type: int, dims: list) -> bytes:
    shape = b"".join(_field(1, _field(2, d) if isinstance(d, str) else _field(1, d)) for d in dims)
    tensor_type = _field(1, elem_type) + _field(2, shape)
    return _field(1, name) + _field(2, _field(1, tensor_type))


def write(folder: str, seed: int = 7) -> np.ndarray:
    """Write model.onnx and tokenizer.json into ``folder``; returns the token table."""
    from tokenizers import Tokenizer, models, pre_tokenizers, processors

    vocab = {t: i for i, t in enumerate(SPECIAL + WORDS)}
    tok = Tokenizer(models.WordPiece(vocab, unk_token="[UNK]"))
    tok.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tok.post_processor = processors.TemplateProcessing(
        single="[CLS] $A [SEP]", special_tokens=[("[CLS]", vocab["[CLS]"]), ("[SEP]", vocab["[SEP]"])]
    )
    tok.save(os.path.join(folder, "tokenizer.json"))

    table = np.random.default_rng(seed).normal(size=(len(vocab), DIM)).astype(np.float32)
    FLOAT, INT64 = 1, 7
    initializer = b"".join(_field(1, d) for d in table.shape) + _field(2, FLOAT) + _field(8, "E") + _field(9, table.tobytes())
    node = _field(1, "E") + _field(1, "input_ids") + _field(2, "last_hidden_state") + _field(3, "lookup") + _field(4, "Gather")
    graph = (
        _field(1, node)
        + _field(2, "tiny")
        + _field(5, initializer)
        + _field(11, _value_info("input_ids", INT64, ["batch", "seq"]))
        + _field(12, _value_info("last_hidden_state", FLOAT, ["batch", "seq", DIM]))
    )
    model = _field(1, 7) + _field(2, "tests") + _field(7, graph) + _field(8, _field(1, "") + _field(2, 13))
    with open(os.path.join(folder, "model.onnx"), "wb") as f:
        f.write(model)
    return table


def expected(table: np.ndarray, text: str) -> np.ndarray:
    vocab = {t: i for i, t in enumerate(SPECIAL + WORDS)}
    ids = [vocab["[CLS]"]] + [vocab.get(w, vocab["[UNK]"]) for w in text.split()] + [vocab["[SEP]"]]
    v = table[ids].astype(np.float64).mean(axis=0)
    return v / np.linalg.norm(v)
