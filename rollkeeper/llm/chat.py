"""Turn chat records of different layouts into one training format.

A record's layout is known by the fingerprint of its schema: the hash of the
sorted paths of the nested fields it fills.  Each known fingerprint selects a
declarative mapping that yields canonical turns (role, text).  Turns are then
written with control strings around them.  Control strings inside texts are
escaped reversibly, so no text can open or close a turn, and every text can be
read back.  All steps are built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"
BEGIN, END = "<|turn|>", "<|end|>"
#: Strings that mark something in this or other chat templates; an escape bar goes behind their first character.
_CONTROL = r"([<\[])(\\*)(\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"
_ESCAPED = r"([<\[])\\(\\*)(\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"


@dataclass(frozen=True)
class Layout:
    """``required`` and ``optional`` are the field paths records of this layout
    fill (``[]``: inside an array).  Turns come from the fields in ``turns``
    ((role, path) pairs; a path alone makes a whole turn), or from the array
    ``items`` with its ``role`` and ``text`` fields."""
    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    turns: tuple[tuple[str, str], ...] = ()
    items: str = ""
    role: str = "role"
    text: str = "content"
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def fingerprints(self) -> list[str]:
        """Of every set of paths that such a record may fill, joined for hashing."""
        return [",".join(sorted([*self.required, *some])) for n in range(len(self.optional) + 1)
                for some in combinations(self.optional, n)]


LAYOUTS = (
    Layout("messages", ("messages",), ("messages[].role", "messages[].content"), items="messages"),
    Layout("conversations", ("conversations",), ("conversations[].from", "conversations[].value"), items="conversations",
           role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", ("prompt",), ("completion", "system"),
           turns=(("system", "system"), ("user", "prompt"), ("assistant", "completion"))),
    Layout("instruction", ("instruction",), ("input", "output", "system"),
           turns=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)


def _any_filled(items: Column, name: str) -> Column:
    return F.coalesce(F.exists(items, lambda x: x[name].isNotNull()), F.lit(False))


def _paths(schema: T.StructType) -> list[tuple[str, Column]]:
    """(path, whether a record fills it) for top-level fields and those in arrays of structs."""
    found = []
    for f in schema:
        column = F.col(f"`{f.name}`")
        found.append((f.name, column.isNotNull()))
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
            for inner in f.dataType.elementType.names:
                found.append((f"{f.name}[].{inner}", _any_filled(column, inner)))
    return sorted(found, key=lambda x: x[0])


def schema_fingerprint(schema: T.StructType, ignored: set[str]) -> Column:
    """Hash of the sorted paths a record fills, apart from the ``ignored`` columns."""
    filled = [F.when(there, F.lit(path)) for path, there in _paths(schema) if path.split("[]")[0] not in ignored]
    return F.xxhash64(F.concat_ws(",", *filled))


def _mapping(layout: Layout, schema: T.StructType) -> Column | None:
    """The layout's turns as an expression over ``schema``, or None if the table lacks its fields."""
    if any(path not in schema.names for path in layout.required):
        return None
    if layout.items:
        kind = schema[layout.items].dataType
        fields = kind.elementType.names if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType) else []

        def turn(x: Column) -> Column:
            role = x[layout.role].cast("string") if layout.role in fields else F.lit(None).cast("string")
            text = x[layout.text].cast("string") if layout.text in fields else F.lit(None).cast("string")
            for theirs, ours in layout.roles.items():
                role = F.when(role == theirs, ours).otherwise(role)
            return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

        return F.transform(layout.items, turn) if fields else None
    turns = [F.struct(F.lit(role).alias("role"), F.col(f"`{path}`").cast("string").alias("text"))
             for role, path in layout.turns if path in schema.names]
    return F.filter(F.array(*turns), lambda t: t["text"].isNotNull())


def canonical_turns(records: DataFrame, id_cols: list[str], layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``id_cols``, ``layout`` and ``turns`` for every record.  Columns that no
    layout knows are ignored.  A record whose filled fields match no layout comes
    back with a null layout and null turns, so that it can be set aside."""
    known = {p.split("[]")[0] for x in layouts for p in (*x.required, *x.optional)} - set(id_cols)
    print_ = schema_fingerprint(records.schema, {c for c in records.columns if c not in known})
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in layouts:
        mapped = _mapping(layout, records.schema)
        if mapped is not None:
            fits = F.col("_print").isin([F.xxhash64(F.lit(p)) for p in layout.fingerprints()])
            name, turns = F.when(fits, layout.name).otherwise(name), F.when(fits, mapped.cast(TURNS)).otherwise(turns)
    return records.withColumn("_print", print_).select(*id_cols, name.alias("layout"), turns.alias("turns"))


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, escaped or not."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    parts = F.transform(F.split(unescape(role), r"\\\\", -1), lambda p: F.replace(p, F.lit("\\n"), F.lit("\n")))
    return F.array_join(parts, "\\")


def format_turns(chats: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Replace ``turns`` by ``segments``: (text, loss) pieces whose texts, joined,
    are the training text.  Loss is true exactly for the trained role's own texts."""
    def pieces(t: Column) -> Column:
        return F.array(F.struct(F.concat(F.lit(BEGIN), _escape_role(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("loss")),
                       F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))
    return chats.withColumn("turns", F.flatten(F.transform("turns", pieces))).withColumnRenamed("turns", "segments")


def formatted(segments: Column) -> Column:
    """The training text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """Read the turns back from a training text."""
    def turn(part: Column) -> Column:
        inner = F.substring(part, len(BEGIN) + 1, 2 ** 31 - 1)
        line = F.instr(inner, "\n")
        return F.struct(_unescape_role(inner.substr(F.lit(1), line - 1)).alias("role"),
                        unescape(inner.substr(line + 1, F.char_length(inner))).alias("text"))
    parts = F.split(text, r"<\|end\|>\n", -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)
