"""Synthetic documents for the tests."""

from random import Random

from pyspark.sql.functions import create_map, lit

DOCUMENTS_DDL = "doc_id bigint, text string"
SYLLABLES = {
    "en": "th er an re on in ing tion ed ly wh sh".split(),
    "de": "sch ung keit ge ver ein ich tz pf ü ä en".split(),
    "fr": "eau eux oi é è ment que ier elle ou ç en".split(),
    "es": "ción os as ado ll ñ rr que mente ja ez í".split(),
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row id ids key count place rank score kept spans shard slot lane turn group start length offset pieces "
    "line lines number doc version first digest buckets class class_id leader host path rule verdict "
    "vector cell n_words n_removed lang_pred decoded redacted _own_shuffle"
).split()


def generate_text(seed, n_words, lang="en"):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "12 345 -- 6",
    "one",
    "\x00 nul \u00a0 no-break \u2028 😀 梦 ▁mark � \U000e0041",
    "ends in blanks  \n\n ",
    generate_text(1, 60),
    generate_text(1, 60),
    "\n".join(generate_text(seed, 40) for seed in range(2, 1200)),
    "x" * 100_000,
]
# Includes a duplicate row, an ID with two different texts, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (7, EDGE_CASE_TEXTS[7]),
    (4, "another one"),
    (None, None),
    (None, "no id"),
]


def with_conflicting_columns(df):
    """Add columns that operators must tolerate: conflicting names, a dotted name and a map type."""
    extra_columns = {
        name: lit("mine")
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
        if name not in df.columns
    }
    return df.withColumns({**extra_columns, "tags": create_map(lit("a"), lit(1))})


def documents(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), DOCUMENTS_DDL).coalesce(3)
    )


def assert_columns_preserved(result_df, *output_columns):
    """Assert that the columns from `with_conflicting_columns` are unchanged, except for `output_columns`."""
    columns = [
        f"`{name}`"
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
        if name not in output_columns
    ]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {value for row in result_df.select(*columns).collect() for value in row} == {
        "mine"
    }
