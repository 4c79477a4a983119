"""Text operators of the code-generation service, as table-to-table jobs.

The service keeps a catalog of tagged snippets, lists it in a selection
prompt, parses the model's JSON reply, bundles the chosen snippet bodies into a
generation prompt and finally extracts code from the streamed answer.  Each
function here does one of those steps for a whole table of files, requests,
replies or events, using only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindling.functions.text import unicode_strip

# Marker line that opens a catalog section: a name and a comma-separated tag list.
SNIPPET_MARKER = r"# --- snippet: (.*), tags: (.*) ---"

# A ```json fence around the reply text: the shortest text between the fences.
JSON_FENCE = r"(?s)```json\n(.*?)\n```"

# First complete <code> ... </code> block of an answer.
CODE_BLOCK = r"(?s)<code>(.*?)</code>"

# An opening fence (three backticks or three single quotes) that announces python.
OPENING_FENCE = r"(?U)\A(?:```|''')\s*python\n?"

# A closing fence at the very end, with the line break before it.
CLOSING_FENCE = r"\n?(?:```|''')\z"

# The event kinds of the service's workflow log.
EVENT_KINDS = ("prompt", "selection", "log", "code")


def normalize_newlines(col: Column) -> Column:
    """Turn CRLF and lone CR into LF, as Python's text mode does when reading a file."""
    return F.regexp_replace(col, r"\r\n?", "\n")


def split_sections(
    files: DataFrame,
    content: str = "content",
    marker: str = SNIPPET_MARKER,
) -> DataFrame:
    """Split whole files into tagged sections, one row per marker.

    ``marker`` is a regular expression with two groups, the section name and
    its tag list.  It is applied line by line (``.`` never crosses a line
    break) and both groups are greedy.  Text before the first marker is
    dropped and a file without markers gives no rows.  Names stay verbatim;
    tags are split on every comma and stripped; bodies run up to the next
    marker and are stripped.

    Output: the other columns of ``files``, then ``ordinal int`` (position of
    the marker in its file), ``name``, ``tags array<string>`` and ``body``.
    """
    pattern = "(?d)" + marker
    text = normalize_newlines(F.col(content))
    names = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    tag_lists = F.regexp_extract_all(text, F.lit(pattern), F.lit(2))
    # Java's split keeps the leading piece (text before the first marker) and
    # trailing empty pieces, so piece i + 1 is the body of marker i.
    pieces = F.split(text, pattern, -1)
    sections = F.transform(
        names,
        lambda name, i: F.struct(
            name.alias("name"),
            tag_lists[i].alias("tags"),
            pieces[i + 1].alias("body"),
        ),
    )
    keep = [c for c in files.columns if c != content]
    exploded = files.select(*keep, F.posexplode(sections).alias("ordinal", "section"))
    return exploded.select(
        *keep,
        F.col("ordinal").cast("int").alias("ordinal"),
        F.col("section.name").alias("name"),
        F.transform(F.split("section.tags", ",", -1), unicode_strip).alias("tags"),
        unicode_strip(F.col("section.body")).alias("body"),
    )


def ordered_concat(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    separator: str = "",
    alias: str = "text",
    distinct: bool = False,
    keep_empty: bool = False,
) -> DataFrame:
    """Concatenate ``value`` per group of ``keys`` in ascending ``order``.

    Null values are skipped.  With ``distinct``, repeated ``(order, value)``
    pairs count once, so delivered-twice rows need no separate
    de-duplicating shuffle.  The group is gathered into one row, so ``keys``
    must identify a bounded unit (one request, one catalog), never the whole
    table.  Partial aggregation collects on the map side before the shuffle.
    ``n_parts`` is the number of parts joined.  With ``keep_empty``, groups
    that hold only null values stay, with an empty text and 0 parts.
    """
    gather = F.collect_set if distinct else F.collect_list
    present = F.col(value).isNotNull()
    parts = gather(F.when(present, F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))))
    rows = df if keep_empty else df.where(present)
    grouped = rows.groupBy(*keys).agg(F.array_sort(parts).alias("_parts"))
    return grouped.select(
        *keys,
        F.array_join(F.transform("_parts", lambda x: x["_v"]), separator).alias(alias),
        F.size("_parts").cast("long").alias("n_parts"),
    )


def catalog_lines(entries: DataFrame) -> DataFrame:
    """One listing line per catalog entry: ``- NAME: (Tags: T1, T2)``."""
    return entries.withColumn(
        "line",
        F.concat(F.lit("- "), F.col("name"), F.lit(": (Tags: "), F.array_join("tags", ", "), F.lit(")")),
    )


def fill_template(template: str, *values: Column) -> Column:
    """Fill the ``{}`` slots of ``template`` with ``values``, in order and in one pass.

    Inserted values are verbatim: nothing is escaped or trimmed and slot
    markers inside a value stay as text.  A null value inserts an empty string.
    """
    parts = template.split("{}")
    if len(parts) != len(values) + 1:
        raise ValueError(f"template has {len(parts) - 1} slots but {len(values)} values were given")
    pieces: list[Column] = [F.lit(parts[0])]
    for value, tail in zip(values, parts[1:]):
        pieces += [F.coalesce(value, F.lit("")), F.lit(tail)]
    return F.concat(*pieces)


def escape_cdata(text: Column) -> Column:
    """Keep ``]]>`` in ``text`` from ending the CDATA section around it: the section is closed and reopened inside."""
    return F.replace(text, F.lit("]]>"), F.lit("]]]]><![CDATA[>"))


def _strict_json(text: Column) -> Column:
    """The JSON value that ``text`` consists of, as a variant; null if anything else stands before or after it.

    Spark's parser ignores what follows a value.  So the text is parsed as the
    first of two elements, where only its own hash may come second.
    """
    guard = F.sha2(text, 256)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), guard, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == guard, F.try_variant_get(pair, "$[0]", "variant"))


def parse_selection(reply: Column, key: str = "selected_snippets") -> Column:
    """Parse a selector reply into ``struct<selected: array<string>, parse_ok: boolean>``.

    A ```json fence is unwrapped in place, then the text is stripped.  It must
    be one strict JSON object with nothing after its closing brace.  A missing
    or null ``key`` gives ``[]`` and ``true``; an array of strings is returned
    as it is; anything else, and a null reply, gives ``[]`` and ``false``.
    """
    cleaned = unicode_strip(F.regexp_replace(reply, JSON_FENCE, "$1"))
    doc = _strict_json(cleaned)
    is_object = F.schema_of_variant(doc).startswith("OBJECT<")
    field = F.try_variant_get(doc, f"$.{key}", "variant")
    field_type = F.schema_of_variant(field)
    names = F.try_variant_get(doc, f"$.{key}", "array<string>")
    empty = F.array().cast("array<string>")
    is_string_array = field_type.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(names, lambda x: x.isNull())
    selected = F.when(reply.isNotNull() & is_object & is_string_array, names).otherwise(empty)
    parse_ok = (
        F.when(reply.isNull() | ~F.coalesce(is_object, F.lit(False)), F.lit(False))
        .when(field.isNull() | (field_type == "VOID"), F.lit(True))
        .otherwise(F.coalesce(is_string_array, F.lit(False)))
    )
    return F.struct(selected.alias("selected"), parse_ok.alias("parse_ok"))


def parse_name_array(text: Column) -> Column:
    """Read text as a strict JSON array of strings; null when it is anything else."""
    doc = _strict_json(unicode_strip(text))
    names = F.try_variant_get(doc, "$", "array<string>")
    ok = F.schema_of_variant(doc).isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(names, lambda x: x.isNull())
    return F.when(ok, names)


def decode_events(events: DataFrame, content: str = "content") -> DataFrame:
    """Split ``kind:payload`` event text into ``kind``, ``subtype`` and ``payload``.

    Only the four known kinds are kept (case-sensitive); null text and text
    without a colon give no row.  ``prompt`` events carry a subtype before a
    second colon.  Payloads keep their colons.  Works on batch and streaming
    input alike.
    """
    parts = F.split(F.col(content), ":", 2)
    # get() yields null past the end of an array instead of failing
    kind, rest = F.get(parts, 0), F.get(parts, 1)
    keep = [c for c in events.columns if c != content]
    return (
        events.where(F.col(content).contains(":"))
        .select(*keep, kind.alias("kind"), rest.alias("_rest"))
        .where(F.col("kind").isin(*EVENT_KINDS))
        .select(
            *keep,
            "kind",
            F.when(F.col("kind") == "prompt", F.get(F.split("_rest", ":", 2), 0)).alias("subtype"),
            F.when(F.col("kind") == "prompt", F.get(F.split("_rest", ":", 2), 1))
            .otherwise(F.col("_rest"))
            .alias("payload"),
        )
    )


def extract_code(response: Column) -> Column:
    """Clean code out of a model answer: ``struct<has_block: boolean, code: string>``.

    The first complete ``<code>`` block wins, even if empty; without one the
    whole answer is used.  The text is stripped, an opening fence is removed
    only when ``python`` follows it, a closing fence at the end is always
    removed, and the result is stripped again.
    """
    has_block = response.rlike(CODE_BLOCK)
    inner = F.when(has_block, F.regexp_extract(response, CODE_BLOCK, 1)).otherwise(response)
    code = unicode_strip(inner)
    code = F.regexp_replace(code, OPENING_FENCE, "")
    code = unicode_strip(F.regexp_replace(code, CLOSING_FENCE, ""))
    return F.struct(has_block.alias("has_block"), code.alias("code"))
