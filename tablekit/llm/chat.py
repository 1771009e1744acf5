"""Turn chat records of different layouts into one text format with a loss mask.

The nested field paths of a record are hashed to a fingerprint. The fingerprint selects a mapping
that says where the turns are. Turns are written as

    <|im_start|>role
    text<|im_end|>

and control strings inside texts are escaped so that the original can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns.

    ``fields`` are the field paths of a record; ``[].role`` is a field of the objects in its list.
    Those in ``optional`` may be missing. ``turns`` is SQL that gives roles and texts, over the map
    ``fields`` and the array of maps ``items``. Turns without a text are left out if ``skip_null``.
    """

    name: str
    fields: tuple[str, ...]
    turns: str
    optional: tuple[str, ...] = ()
    skip_null: bool = True

    def signatures(self) -> list[str]:
        return [
            ",".join(sorted({*self.fields} - {*missing}))
            for n in range(len(self.optional) + 1)
            for missing in combinations(self.optional, n)
        ]


def _fields_as_turns(**roles: str) -> str:
    """One turn from each named field, in order."""
    parts = [f"named_struct('role', '{role}', 'text', fields['{field}'])" for field, role in roles.items()]
    return f"array({', '.join(parts)})"


LAYOUTS = (
    Layout("prompt", ("prompt", "response", "system"),
           _fields_as_turns(system="system", prompt="user", response="assistant"), ("system",)),
    Layout("instruction", ("input", "instruction", "output"),
           "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', fields['instruction'], nullif(fields['input'], ''))), "
           "named_struct('role', 'assistant', 'text', fields['output']))", ("input",)),
    Layout("messages", ("messages", "[].content", "[].role"),
           "transform(items, m -> named_struct('role', m['role'], 'text', m['content']))",
           ("[].content", "[].role"), skip_null=False),
    Layout("conversations", ("conversations", "[].from", "[].value"),
           "transform(items, m -> named_struct('role', "
           "coalesce(element_at(map('human', 'user', 'gpt', 'assistant'), m['from']), m['from']), 'text', m['value']))",
           ("[].from", "[].value"), skip_null=False),
)
#: Fields of a record that hold its list of turns.
LISTS = ("messages", "conversations")
#: One text may be as long as a string can be.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


def signature(fields: str, items: str, known: set[str]) -> Column:
    """Those field paths of a record that are ``known``, in order. Other fields don't matter."""
    nested = F.transform(F.flatten(F.transform(items, F.map_keys)), lambda k: F.concat(F.lit("[]."), k))
    paths = F.concat(F.map_keys(fields), F.coalesce(nested, F.array().cast("array<string>")))
    return F.array_join(F.array_sort(F.array_intersect(paths, F.array(*map(F.lit, sorted(known))))), ",")


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout`` and ``turns`` in place of the JSON text in column ``record``.

    Fields that no layout uses are ignored. A record that isn't JSON, or whose other fields
    match no layout, gets null in both. An empty list has no turns. A null text counts as empty,
    and a field that holds null gives no turn in the layouts of single fields.
    """
    rest = [c for c in records.columns if c not in (record, "layout", "turns", "fields", "items")]
    kept = [F.col(c).alias(f"_tk_{i}") for i, c in enumerate(rest)]
    parsed = records.select(*kept, F.from_json(record, "map<string,string>", ANY_LENGTH).alias("fields"))
    listed = parsed.withColumn("items", F.from_json(
        F.coalesce(*[F.col("fields")[name] for name in LISTS]), "array<map<string,string>>", ANY_LENGTH))
    known = {path for entry in layouts for path in entry.fields}
    hashed = listed.withColumn("fingerprint", F.xxhash64(signature("fields", "items", known)))
    turns, layout = F.lit(None).cast(TURNS), F.lit(None).cast("string")
    for entry in layouts:
        matches = F.col("fingerprint").isin([F.xxhash64(F.lit(s)) for s in entry.signatures()])
        found = F.expr(entry.turns).cast(TURNS)
        if entry.skip_null:
            found = F.filter(found, lambda t: t["text"].isNotNull())
        layout = F.when(matches, F.lit(entry.name)).otherwise(layout)
        turns = F.when(matches, found).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    named = hashed.select("*", layout.alias("layout"), filled.alias("turns"))
    return named.select(*[F.col(f"_tk_{i}").alias(c) for i, c in enumerate(rest)],
                        F.when(F.col("turns").isNotNull(), F.col("layout")).alias("layout"), "turns")


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|`` and so on, so that no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_turns(conversations: DataFrame, turns: str = "turns") -> DataFrame:
    """Add ``formatted`` and ``loss_spans``: (start, length) in characters of each assistant text.

    Roles are URL-encoded, which leaves plain names as they are. No turns give an empty text,
    and null turns a null one.
    """
    marked = F.transform(turns, lambda t: F.struct(
        t["role"].alias("role"), F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body")))
    placed = F.aggregate(
        "_tk_marked",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start int, length int>>").alias("spans")),
        lambda state, t: F.struct(
            (state["at"] + F.length(t["head"]) + F.length(t["body"]) + len(END) + 1).alias("at"),
            F.when(t["role"] == "assistant", F.concat(state["spans"], F.array(F.struct(
                (state["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length")))))
            .otherwise(state["spans"]).alias("spans"),
        ),
    )
    joined = F.array_join(F.transform("_tk_marked", lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))), "")
    kept = [c for c in conversations.columns if c not in ("formatted", "loss_spans")]
    return conversations.withColumn("_tk_marked", marked).select(
        *kept, joined.alias("formatted"), placed["spans"].alias("loss_spans"))


def read_turns(formatted: str) -> Column:
    """The turns of a formatted text, as they were before."""
    pieces = F.split(F.col(formatted), r"<\|im_end\|>\n")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        F.url_decode(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text")))


def masked_text(formatted: str, spans: str) -> Column:
    """All text under the loss mask as it was before, with nothing between the spans."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.substr(F.col(formatted), s["start"] + 1, s["length"]))), "")


def format_conversations(records: DataFrame) -> DataFrame:
    """Format ``records`` (``conv_id`` and JSON text ``record``) and digest what can be read back.

    One row per record: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed
    of each turn), ``loss_chars`` and ``loss_sha256`` (the text under the loss mask),
    ``formatted_chars`` and ``layout``. A record of an unknown layout has nulls in their place.
    """
    formatted = format_turns(canonical_turns(records))
    back = formatted.withColumns({
        "turns": read_turns("formatted"), "loss": masked_text("formatted", "loss_spans")})
    digest = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(digest, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "layout",
    )
