"""Building blocks for the DuckDB reference SQL of the queries.

DuckDB has no lossy UTF-8 decoder, so ``decoded(col)`` spells one out: the
bytes are written as hex, split into valid UTF-8 sequences, truncated prefixes
of valid sequences (maximal subparts) and single bytes, and every token that
is not a valid sequence becomes U+FFFD (hex EFBFBD).
"""

# Valid UTF-8 sequences as upper-case hex (the well-formed byte sequences table of Unicode).
_VALID = "|".join([
    "[0-7][0-9A-F]",
    "(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]",
    "E0[AB][0-9A-F][89AB][0-9A-F]",
    "E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]",
    "ED[89][0-9A-F][89AB][0-9A-F]",
    "F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]",
    "F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]",
    "F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]",
])
# Truncated prefixes of valid sequences, each replaced by one U+FFFD.
_PREFIX = "|".join([
    "F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]",
    "F[1-3][89AB][0-9A-F][89AB][0-9A-F]",
    "F48[0-9A-F][89AB][0-9A-F]",
    "F0(?:9[0-9A-F]|[AB][0-9A-F])",
    "F[1-3][89AB][0-9A-F]",
    "F48[0-9A-F]",
    "E0[AB][0-9A-F]",
    "E[1-9A-CEF][89AB][0-9A-F]",
    "ED[89][0-9A-F]",
])
_TOKEN = f"(?:{_VALID})|(?:{_PREFIX})|[0-9A-F]{{2}}"


def decoded(col: str) -> str:
    """DuckDB expression: ``col`` (a BLOB) decoded as UTF-8 with U+FFFD replacement; null stays null."""
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE coalesce(try(decode({col})), decode(from_hex(array_to_string("
        f"list_transform(regexp_extract_all(hex({col}), '{_TOKEN}'), "
        f"lambda t: CASE WHEN regexp_full_match(t, '{_VALID}') THEN t ELSE 'EFBFBD' END), '')))) END")


def shown(expr: str) -> str:
    """DuckDB expression: text as a console line shows it, ``null`` for a missing value."""
    return f"coalesce(CAST({expr} AS VARCHAR), 'null')"


def epoch_ms(ts: str) -> str:
    """Epoch milliseconds truncated, as Spark's ``unix_millis`` computes them."""
    return f"(epoch_us({ts}) // 1000)"


def distinct_records(columns: str, where: str = "TRUE") -> str:
    """One row per (topic, partition, offset) of ``topic_records``; copies are exact."""
    return (f"(SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY topic, \"partition\", \"offset\") "
            f"AS _rn FROM topic_records WHERE {where}) WHERE _rn = 1)")
