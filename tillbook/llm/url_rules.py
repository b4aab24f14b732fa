"""Allow or block URLs with host and path rules, using only built-in Spark functions.

Each URL is expanded into lookup expressions that a rule could equal, such as `net/` and `example.net/en/`: a
host suffix followed by a path prefix. This turns matching into an equi-join, so the cost per URL does not
grow with the number of rules. The join key is a prefix of each expression's SHA-256 digest, and candidate
matches are verified against the full digest.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    explode,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    sha2,
    startswith,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
)

from tillbook.llm.columns import unpack
from tillbook.operators.joins import skew_join

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
VERDICTS = ("allow", "block")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its best matching `rule`, and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased. The path
    runs from there to `?` or `#`. No other normalization is applied. Both are empty if the URL is null or has
    no `://`.

    `rules` has a `host`, a `path` that is empty or starts with `/`, and a `verdict` of allow or block. A null
    path is treated as empty, and invalid rules are ignored. A rule matches its host and all subdomains if its
    path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by the longer
    host, then block over allow. If no rule matches, `rule` is null and the verdict is `default`.

    Returns one row per row of `pages`, even with duplicate pages or rules. The number of lookup expressions
    is bounded regardless of URL length. Spark broadcasts small rule sets and otherwise splits hot keys.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "The default must be allow or block, and a hash prefix has 1 to 7 bytes."
        )
    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        struct("*").alias("row"), _ascii_lower(host).alias("host"), path.alias("path")
    )
    rules = _select_valid_rules(rules)

    expressions = parsed.select(
        "host", "path", explode(_build_lookup_expressions(rules)).alias("expression")
    )
    lookup_keys = _with_digest(expressions, "expression", prefix_bytes).drop(
        "expression"
    )
    precedence = struct(length("rule"), length("host"), "verdict", "rule").alias(
        "ranked"
    )
    rule_index = _with_digest(rules, "rule", prefix_bytes).select(
        "hash_prefix", "rule_digest", precedence
    )
    candidates = skew_join(lookup_keys, rule_index.distinct(), ["hash_prefix"])
    # Digests have a fixed length, so startswith tests equality. With ==, Spark would add them to the join key.
    matches = candidates.where(startswith("expression_digest", "rule_digest"))
    best_matches = matches.groupBy("host", "path").agg(F.max("ranked").alias("winner"))

    return unpack(
        skew_join(parsed, best_matches, ["host", "path"], "left"),
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(default)),
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _select_valid_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & col("verdict").isin(*VERDICTS)
    )
    columns = (
        host.alias("host"),
        path.alias("path"),
        concat(host, path).alias("rule"),
        "verdict",
    )
    return rules.where(is_valid).select(*columns)


def _build_lookup_expressions(rules: DataFrame) -> Column:
    """Build a URL's host suffix and path prefix combinations, limited to the shapes found in `rules`.

    A shape is the number of host labels, the number of slashes, and the path length from the last slash on.
    The number of possible shapes depends on the length of the longest rule, not on the number of rules.
    """
    slash_count = regexp_count("path", lit("/"))
    shapes = rules.select(
        regexp_count("host", lit(r"\.")) + 1,
        slash_count,
        length(substring_index("path", "/", -1)) + least(slash_count, lit(1)),
    )

    def build_expression(shape: Column) -> Column:
        host_suffix = call_function("substring_index", "host", lit("."), -shape[0])
        directory = call_function("substring_index", "path", lit("/"), shape[1])
        return concat(host_suffix, left("path", length(directory) + shape[2]))

    distinct_shapes = lit([list(shape) for shape in shapes.distinct().collect()]).cast(
        "array<array<int>>"
    )
    return array_distinct(transform(distinct_shapes, build_expression))


def _with_digest(df: DataFrame, column: str, prefix_bytes: int) -> DataFrame:
    digest = sha2(column, 256)
    prefix = conv(substring(digest, 1, 2 * prefix_bytes), 16, 10).cast("bigint")
    return df.withColumns({f"{column}_digest": unhex(digest), "hash_prefix": prefix})
