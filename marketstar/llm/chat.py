"""Chat formatting at the token level.

Every turn is encoded by itself: its role and its text as ordinary text, with reserved ids
spliced in around them, so no text can ever produce a control token. The formatted string
is protected too: control strings that occur in a text are broken by an invisible escape
character, which can be taken out again. A turn's place in its conversation, and with it
the loss mask, follows from prefix sums of token counts, so a conversation of any length is
a run of rows and never has to fit in one.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Marks of this template and of other common ones.
CONTROL = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>",
           "<|im_start|>", "<|im_end|>", "<|system|>", "<|user|>", "<|assistant|>", "<|eot_id|>",
           "<|start_header_id|>", "<|end_header_id|>", "<|begin_of_text|>", "<start_of_turn>", "<end_of_turn>")
ESCAPE = "⁠"  # word joiner: no width, and no break
PIECE = 1 << 16    # characters encoded at once

_TO_ESCAPE = re.compile(f"{ESCAPE}|(?=(?:{'|'.join(map(re.escape, CONTROL))}))(.)", re.S)
_TO_RESTORE = re.compile(f"{ESCAPE}({ESCAPE}?)")
_TOKENS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("n_tokens", pa.int64()),
                     ("loss_from", pa.int64()), ("loss_to", pa.int64()), ("ids", pa.list_(pa.int32())),
                     ("text", pa.string())])
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
_loaded: dict[int, object] = {}


def escape(text: str) -> str:
    """Put an escape character after the first character of every control string, and
    double those that the text has itself."""
    return _TO_ESCAPE.sub(lambda m: ESCAPE * 2 if m[0] == ESCAPE else m[0] + ESCAPE, text)


def unescape(text: str) -> str:
    return _TO_RESTORE.sub(r"\1", text)


def _tokenizer(definition: str):
    """The tokenizer, loaded once per Python worker; control strings are ordinary text to it."""
    key = hash(definition)
    if key not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        _loaded[key] = Tokenizer.from_str(definition)
        _loaded[key].encode_special_tokens = True
    return _loaded[key]


def _encode(tokenizer, text: str) -> list[int]:
    parts = [text[i:i + PIECE] for i in range(0, len(text), PIECE)]
    return list(itertools.chain.from_iterable(
        e.ids for e in tokenizer.encode_batch(parts, add_special_tokens=False)))


def _encoded_turns(definition: str, learned_role: str):
    def run(batches):
        tokenizer = _tokenizer(definition)
        turn, text_mark, end = (tokenizer.get_vocab_size() + k for k in range(3))
        for batch in batches:
            out = []
            for conv, at, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                role, text = role or "", text or ""
                head = [turn, *_encode(tokenizer, escape(role)), text_mark]
                ids = [*head, *_encode(tokenizer, escape(text)), end]
                learned = len(ids) - 1 if role == learned_role else len(head)
                out.append({"conv_id": conv, "turn": at, "role": role, "n_tokens": len(ids), "ids": ids,
                            "loss_from": len(head), "loss_to": learned,
                            "text": text})
                if len(ids) > 1 << 16 or len(out) >= 1000:
                    yield pa.RecordBatch.from_pylist(out, _TOKENS)
                    out = []
            if out:
                yield pa.RecordBatch.from_pylist(out, _TOKENS)
    return run


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The definition of a byte-level tokenizer, from `folder` or the one TOKENIZER_DIR names.
    The driver reads it and sends it along, so executors need no such folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def format_conversations(turns: DataFrame, tokenizer: str, learned_role: str = "assistant") -> DataFrame:
    """One row per turn: conv_id, position (from 1), role, ids, first_token, loss_start, loss_end.

    `ids` are the turn's tokens. `first_token`, `loss_start` and `loss_end` count tokens from
    the conversation's beginning; the loss covers the texts of `learned_role`, without marks.
    Null texts and roles are empty; rows with a null conv_id form one conversation; equal
    turn numbers are ordered by role and text; null ones come first.
    """
    encoded = turns.select("conv_id", "turn", "role", "text").mapInArrow(
        _encoded_turns(tokenizer, learned_role),
        "conv_id long, turn long, role string, n_tokens long, loss_from long, loss_to long, "
        "ids array<int>, text string")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens")
    return (encoded.withColumn("first_token", before).withColumn("position", F.row_number().over(order))
            .select("conv_id", "position", "role", "ids", "first_token",
                    (F.col("first_token") + F.col("loss_from")).alias("loss_start"),
                    (F.col("first_token") + F.col("loss_to")).alias("loss_end")))


class _Reading:
    """What has been read of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}


def _read_back(definition: str):
    def run(batches):
        tokenizer = _tokenizer(definition)
        text_mark = tokenizer.get_vocab_size() + 1
        decode = lambda ids: tokenizer.decode(ids, skip_special_tokens=False) if ids else ""
        now, done = None, []
        for batch in batches:
            for conv, ids, first, start, end in zip(*[c.to_pylist() for c in batch.columns]):
                if now is None or conv != now.conv_id:
                    if now is not None:
                        done.append(now.row())
                    now = _Reading(conv)
                at = ids.index(text_mark)
                role, text = decode(ids[1:at]), decode(ids[at + 1:-1])
                now.chars += len(TURN) + len(role) + len(TEXT) + len(text) + len(END)
                learned = unescape(decode(ids[start - first:end - first]))
                now.loss.update(learned.encode())
                now.loss_chars += len(learned)
                now.all.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                now.turns += 1
            if done:
                yield pa.RecordBatch.from_pylist(done, _DIGESTS)
                done = []
        if now is not None:
            yield pa.RecordBatch.from_pylist([now.row()], _DIGESTS)
    return run


def digests(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Decode formatted conversations and sum up each one: its turns, the text under the loss
    mask and the length of the formatted string. Turns are read as a stream."""
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .select("conv_id", "ids", "first_token", "loss_start", "loss_end")
            .mapInArrow(_read_back(tokenizer), "conv_id long, n_turns long, turns_sha256 string, "
                        "loss_chars long, loss_sha256 string, formatted_chars long"))
