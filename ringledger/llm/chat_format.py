"""Chat transcripts of any layout as training text with a loss mask.

Records arrive in many layouts: message lists, instruction and response,
prompt and completion, one row per turn.  A record's nested field paths are
hashed to a fingerprint, and the fingerprint selects one of the declarative
:data:`LAYOUTS`, which says where roles and texts are.  The turns become::

    <|im_start|>role
    text<|im_end|>

and the mask covers the assistant's texts.  Control strings inside texts are
escaped: of ``<|`` and ``<\\|``, ``<\\\\|`` and so on, each gets one more
backslash, so that no text can open or close a turn and :func:`read_back`
restores every text exactly.

Transcripts are formatted in parts along a global order, so that one of any
length is spread over many tasks.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.session import ship_package

START, END = "<|im_start|>", "<|im_end|>"
PART = 1 << 20  # characters after which a transcript goes on in a new part


class Layout(NamedTuple):
    """Where a record keeps its turns.

    ``turns`` lists pairs of role and text, each a path of field names or, for
    a role, ``=name``.  With ``each``, the pairs are read from every element of
    that list.  ``before`` names pairs that come first if present.
    """

    turns: tuple[tuple[str, str], ...]
    each: str = ""
    before: tuple[tuple[str, str], ...] = ()

    def needs(self) -> set[str]:
        prefix = f"{self.each}[]." if self.each else ""
        return {prefix + path for pair in self.turns for path in pair if not path.startswith("=")}


LAYOUTS = (
    Layout((("role", "content"),), "messages", (("=system", "system"),)),
    Layout((("from", "value"),), "conversations", (("=system", "system"),)),
    Layout((("role", "text"),)),
    Layout((("role", "content"),)),
    Layout((("=user", "instruction"), ("=user", "input"), ("=assistant", "output")), "", (("=system", "system"),)),
    Layout((("=user", "instruction"), ("=assistant", "output")), "", (("=system", "system"),)),
    Layout((("=user", "instruction"), ("=assistant", "response")), "", (("=system", "system"),)),
    Layout((("=user", "prompt"), ("=assistant", "completion")), "", (("=system", "system"),)),
    Layout((("=user", "prompt"), ("=assistant", "response")), "", (("=system", "system"),)),
    Layout((("=user", "question"), ("=assistant", "answer")), "", (("=system", "system"),)),
)

ROLES = {"human": "user", "gpt": "assistant"}  # other names for roles


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all nested fields; ``[]`` stands for any element of a list."""
    if isinstance(value, dict):
        return {p for name, v in value.items() for p in {f"{path}{name}", *field_paths(v, f"{path}{name}.")}}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{path[:-1]}[].")}
    return set()


def fingerprint(record: object) -> str:
    """Equal for records whose nested fields have the same paths."""
    return hashlib.blake2b("\n".join(sorted(field_paths(record))).encode(), digest_size=8).hexdigest()


def select_layout(record: object, layouts: tuple[Layout, ...] = LAYOUTS) -> Layout | None:
    """The layout whose fields the record has all; of several the one with
    most fields, then the first."""
    paths = field_paths(record)
    return max((x for x in layouts if x.needs() <= paths), key=lambda x: len(x.needs()), default=None)


def _text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def _pairs(record: dict, pairs: tuple[tuple[str, str], ...], optional: bool = False) -> Iterator[tuple[str, str]]:
    for role, text in pairs:
        if not optional or record.get(text) is not None:
            name = role[1:] if role.startswith("=") else _text(record.get(role))
            yield ROLES.get(name, name), _text(record.get(text))


def read_turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """Role and text of every turn of a record."""
    items = record[layout.each] if layout.each else [record]
    return [*_pairs(record, layout.before, True), *(t for item in items if isinstance(item, dict) for t in _pairs(item, layout.turns))]


def canonical_turns(record: Column | str, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Turns of a record given as JSON: array of role and text.

    The layout is looked up by the record's :func:`fingerprint`.  A missing
    text is empty; text that is no string is written as JSON.  The result is
    null where the record is null, no JSON object or of no known layout.
    """

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def turns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, Layout | None] = {}
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            out = []
            for raw in batch.to_pylist():
                try:
                    value = json.loads(raw) if raw is not None else None
                except ValueError:
                    value = None
                key = fingerprint(value)
                if key not in known:
                    if len(known) > 10_000:  # data keys as field names: forget, do not grow
                        known.clear()
                    known[key] = select_layout(value, layouts)
                layout = known[key] if isinstance(value, dict) else None
                out.append(None if layout is None else [{"role": r, "text": t} for r, t in read_turns(value, layout)])
            yield pa.array(out, kind)

    ship_package(SparkSession.active())
    return turns(record)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as training text, and where its own text starts and ends."""
    head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    body = escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def _role(written: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(written))


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of formatted text."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, text = turn.split("\n", 1)
        turns.append((_role(role), unescape(text[:-len(END) - 1])))
    return turns


_PARTS = pa.schema([("id", pa.int64()), ("part", pa.int64()), ("complete", pa.bool_()), ("n_turns", pa.int64()), ("formatted", pa.large_string()),
                    ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def format_transcripts(records: DataFrame, key: str, order: list[str], record: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Format all records with the same ``key`` (long), in the order of the
    columns ``order``, as one transcript.

    ``record`` names a column of JSON records.  Returns id (the key), part,
    complete, n_turns, formatted and loss: the places of the assistant's texts
    in ``formatted``, start inclusive.  A transcript is usually one part; a long
    one goes on in further parts, to be joined by ascending ``part``.
    ``complete`` says that a part is known to be all of its transcript.

    Rows without key form one transcript.  Repeated rows are repeated turns.
    Nulls in ``order`` come first; rows equal in it are put in order of their
    record.  Records without turns add nothing.  An empty table gives no rows.
    """
    by = ["id", *[f"o{i}" for i in range(len(order))]]
    rows = (records.select(F.col(key).cast("long").alias("id"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], F.col(record).alias("record"))
            .repartitionByRange(*by).sortWithinPartitions(*by, "record").select("id", canonical_turns("record", layouts).alias("turns")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        now: tuple | None = None  # the key whose turns are being collected
        texts, loss, size, count = [], [], 0, 0
        whole = False  # whether the transcript began in this task and in this part
        ready: list[tuple] = []

        def close(ended: bool) -> None:
            nonlocal part, texts, loss, size, count
            if texts:
                ready.append((now[0], part, whole and ended, count, "".join(texts), loss))
                part += 1
            texts, loss, size, count = [], [], 0, 0

        for batch in batches:
            for own, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if now != (own,):
                    close(True)
                    whole, now = now is not None, (own,)
                for turn in turns or []:
                    if size > PART:
                        close(False)
                        whole = False
                    text, start, end = format_turn(turn["role"], turn["text"])
                    if turn["role"] == "assistant":
                        loss.append({"start": size + start, "end": size + end})
                    texts.append(text)
                    size += len(text)
                    count += 1
                if len(ready) >= 1000 or ready and size > PART // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), _PARTS)], schema=_PARTS)
                    ready.clear()
        close(False)  # it may go on in the next task
        if ready:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), _PARTS)], schema=_PARTS)

    return rows.mapInArrow(join, "id long, part long, complete boolean, n_turns long, formatted string, loss array<struct<start: long, end: long>>")


class _Digest:
    """What a transcript's formatted text gives when it is read back."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, loss: list[dict]) -> None:
        for role, text in read_back(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        for span in loss:
            text = unescape(formatted[span["start"]:span["end"]])
            self.loss.update(text.encode())
            self.loss_chars += len(text)
        self.formatted_chars += len(formatted)

    def row(self, own: int | None) -> tuple:
        return own, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


_DIGEST = pa.schema([("id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def digest_transcripts(parts: DataFrame) -> DataFrame:
    """Digests of transcripts, read back from what :func:`format_transcripts`
    returned: per id n_turns, turns_sha256 (role, line end, text, line end of
    each turn), loss_chars and loss_sha256 (the texts under the mask) and
    formatted_chars.

    Complete parts are digested where they are.  Only the others travel, and
    are digested part after part, without being gathered.
    """
    names = [f.name for f in _DIGEST]
    kinds = "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own, part, complete, formatted, loss in zip(*[c.to_pylist() for c in batch.columns]):
                if complete:
                    digest = _Digest()
                    digest.add(formatted, loss)
                    rows.append((*digest.row(own), part, None, None))
                else:
                    rows.append((own, *[None] * 5, part, formatted, loss))
            if rows:
                schema = pa.schema([*_DIGEST, _PARTS.field("part"), _PARTS.field("formatted"), _PARTS.field("loss")])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def late(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["formatted"] is None:
                    rows.append(tuple(row[n] for n in names))
                    continue
                if digest is None or now != row["id"]:
                    if digest is not None:
                        rows.append(digest.row(now))
                    now, digest = row["id"], _Digest()
                digest.add(row["formatted"], row["loss"])
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _DIGEST)], schema=_DIGEST)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(digest.row(now), _DIGEST)], schema=_DIGEST)

    return (parts.select("id", "part", "complete", "formatted", "loss")
            .mapInArrow(early, f"{kinds}, part long, formatted string, loss array<struct<start: long, end: long>>")
            .repartition("id").sortWithinPartitions("id", "part").mapInArrow(late, kinds))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format a table of turns (conv_id, turn, role, text; other columns are
    ignored) and return the digests of every conversation by conv_id.  A
    missing role or text is empty."""
    records = turns.select("conv_id", "turn", F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}).alias("record"))
    return digest_transcripts(format_transcripts(records, "conv_id", ["turn"], "record")).withColumnRenamed("id", "conv_id")
