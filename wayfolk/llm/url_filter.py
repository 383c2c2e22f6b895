"""URL filtering with allow/block lists and association rules mined from labels. No Python runs on executors.

FP-growth finds the frequent token itemsets among blocked URLs. Each is then counted over all labelled URLs, and
becomes a rule if it meets the support and confidence thresholds and no proper subset does. Rules are matched through
an inverted index: each is keyed by its rarest token and checked only against the URLs that contain that token.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    md5,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from wayfolk.functions.formulas import to_named_columns
from wayfolk.llm.columns import lower_ascii, pack_columns, unpack_columns
from wayfolk.operators.joins import lookup_join
from wayfolk.sources.scratch import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class ListedRule:
    """An allow or block ``verdict`` for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as written in an allow/block list. The longest matching rule takes precedence."""
        return self.host + self.path


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.9,
    least_urls: int = 5,
    max_rule_tokens: int = 3,
    tokens_per_basket: int = 12,
) -> DataFrame:
    """Mine blocking rules from ``labelled_urls`` (url, blocked).

    Each rule has its tokens, the rarest of them as ``token``, support and confidence. Rows with a null in either
    input column are dropped, and duplicate rows count once. The result is empty if no URL is blocked. All tokens of
    a URL are used, regardless of its length.

    Args:
        min_support: the minimum fraction of blocked URLs that a rule must match.
        min_confidence: the minimum fraction of a rule's matching labelled URLs that must be blocked.
        least_urls: the minimum number of blocked URLs that a rule must match.
        max_rule_tokens: the maximum number of tokens in a rule.
        tokens_per_basket: FP-growth enumerates every subset of a frequent itemset, so a URL with more frequent tokens
            than this is split across several baskets. This affects performance only, not the resulting rules.
    """
    deduplicated = (
        labelled_urls.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    examples = materialize(
        deduplicated.select(
            xxhash64("url").alias("key"), "blocked", _tokenize_url().alias("held")
        )
    )
    min_count = max(least_urls, min_support * examples.where("blocked").count())

    tokens = examples.select("key", "blocked", explode("held").alias("token"))
    # A minimal rule never needs two tokens that occur in exactly the same URLs, so mine only one representative.
    representative = (
        F.min("token").over(Window.partitionBy("urls", "holders")).alias("token")
    )
    item_cols = struct("urls", representative).alias("item"), (
        col("confidence") >= min_confidence
    ).alias("suffices")
    frequent_tokens = materialize(
        _aggregate_block_stats(tokens, "token")
        .where(col("support") >= min_count)
        .select("token", *item_cols)
    )
    # An item that is a rule by itself cannot be part of another minimal rule, so it gets its own basket.
    blocked_items = lookup_join(
        tokens.where("blocked"), frequent_tokens, "token", spread_by="key"
    )
    grouped_items = blocked_items.groupBy("key", when(col("suffices"), col("item")))
    itemsets = grouped_items.agg(sort_array(collect_set("item")).alias("all_items"))
    baskets = materialize(
        _build_baskets(
            itemsets, max_rule_tokens, max(tokens_per_basket // max_rule_tokens, 1)
        )
    )
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    )
    frequent_itemsets = fp_growth.fit(baskets).freqItemsets.where(
        size("items") <= max_rule_tokens
    )
    candidates = materialize(
        frequent_itemsets.selectExpr(
            "array_sort(items).token AS tokens", "array_min(items).token AS token"
        )
    )

    candidate_stats = _aggregate_block_stats(
        _match_rules(examples, candidates), "tokens", "token"
    ).drop("urls", "holders")
    rules = materialize(
        candidate_stats.where(
            (col("support") >= min_count) & (col("confidence") >= min_confidence)
        )
    )
    rule_token_sets = rules.select(
        xxhash64("tokens").alias("key"), col("tokens").alias("held")
    )
    redundant_rules = (
        _match_rules(rule_token_sets, rules)
        .where("held != tokens")
        .selectExpr("held AS tokens")
    )
    return materialize(
        _expand_rules(
            rules.join(redundant_rules, "tokens", "left_anti"),
            frequent_tokens,
            max_rule_tokens,
        )
    )


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Add a verdict for each ``url`` in ``pages``. Listed rules take precedence; otherwise a mined rule match blocks.

    Adds or replaces the columns ``host``, ``path``, ``rule`` (the matching listed rule), ``verdict`` and
    ``mined_rule`` (the highest-confidence match). Every row, including duplicates, is classified by its full URL
    alone. A URL that is null or lacks ``://`` has an empty host and path, matches no rule and is allowed.
    Empty input returns an empty DataFrame.
    """
    join_key = unhex(md5(coalesce(col("url").cast("string"), lit(""))))
    matches = _match_rules(
        pages.select(join_key.alias("key"), _tokenize_url().alias("held")), mined_rules
    )
    best_rule = F.max(
        struct("confidence", "support", concat_ws(" ", "tokens").alias("name"))
    )["name"]
    blocked_urls = materialize(
        matches.groupBy("key").agg(best_rule.alias("mined_rule"))
    )
    packed_df = pack_columns(
        pages,
        key=join_key,
        host=host(),
        path=path(),
        listed=match_listed_rule(listed_rules),
    )
    joined_df = lookup_join(packed_df, blocked_urls, "key", "left", spread_by="key")
    verdict = coalesce(
        "listed.verdict", when(col("mined_rule").isNull(), "allow").otherwise("block")
    )
    verdict_cols = {
        "rule": col("listed.name"),
        "verdict": verdict,
        "mined_rule": col("mined_rule"),
    }
    return unpack_columns(joined_df, host=col("host"), path=col("path"), **verdict_cols)


def match_listed_rule(rules: Sequence[ListedRule]) -> Column:
    """Return the name and verdict of the longest rule matching the ``url`` column (the first on ties), or null."""
    dotted_host = concat(lit("."), host())
    match_exprs = (
        when(
            dotted_host.endswith(f".{rule.host}") & path().startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


def host() -> Column:
    """Extract the ASCII-lowercased host from the ``url`` column: after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return lower_ascii(_part(1))


def path() -> Column:
    """Extract the path from the ``url`` column: after the host up to ``?`` or ``#``."""
    return _part(2)


def _part(group_idx: int) -> Column:
    return regexp_extract(
        coalesce(col("url").cast("string"), lit("")), _URL_PARTS_PATTERN, group_idx
    )


def _tokenize_url() -> Column:
    """Return the distinct alphanumeric tokens of the host, path and query, each prefixed with its component name."""

    def tokenize_component(prefix: str, group_idx: int) -> Column:
        tokens = regexp_extract_all(
            lower_ascii(_part(group_idx)), lit(_TOKEN_PATTERN), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    return array_distinct(
        concat(
            tokenize_component("host", 1),
            tokenize_component("path", 2),
            tokenize_component("query", 3),
        )
    )


def _build_baskets(
    itemsets: DataFrame, chunks_per_basket: int, chunk_size: int
) -> DataFrame:
    """Split ``all_items`` into chunks and build one basket per combination of ``chunks_per_basket`` chunks.

    A short list produces a single basket. Any ``chunks_per_basket`` items co-occur in some basket, so no candidate
    itemset has a lower count among the baskets than among the URLs.
    """
    num_chunks_expr = (
        f"greatest(int(ceil(size(all_items) / {chunk_size})), {chunks_per_basket})"
    )
    baskets = itemsets.selectExpr(
        "all_items", "slice(all_items, 1, 0) AS items", "-1 AS part"
    )
    for remaining in range(chunks_per_basket, 0, -1):
        exploded_df = baskets.withColumn(
            "part",
            expr(f"explode(sequence(part + 1, {num_chunks_expr} - {remaining}))"),
        )
        chunk = F.slice("all_items", col("part") * chunk_size + 1, chunk_size)
        baskets = exploded_df.withColumn("items", concat("items", chunk))
    return baskets.select("items")


def _expand_rules(
    rules: DataFrame, frequent_tokens: DataFrame, max_rule_tokens: int
) -> DataFrame:
    """Expand each rule's representative tokens, ordered rarest first, into all combinations of equivalent tokens."""
    equivalent_tokens = frequent_tokens.selectExpr(
        "item.token AS stand_in", "token AS choice"
    )
    expanded_rules = rules.withColumn("chosen", array().cast("array<string>"))
    for token_idx in range(max_rule_tokens):
        joined_df = expanded_rules.withColumn(
            "stand_in", get("tokens", token_idx)
        ).join(equivalent_tokens, "stand_in", "left")
        expanded_rules = joined_df.selectExpr(
            *rules.columns, "array_append(chosen, choice) AS chosen"
        )
    return expanded_rules.selectExpr(
        "array_sort(array_compact(chosen)) AS tokens",
        "chosen[0] AS token",
        "support",
        "confidence",
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``urls`` (key, held) to every rule whose tokens are a subset of ``held``."""
    candidate_pairs = lookup_join(
        urls.withColumn("token", explode_outer("held")), rules, "token", spread_by="key"
    )
    return candidate_pairs.where("size(array_except(tokens, held)) = 0")


def _aggregate_block_stats(matches: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's URL count (``urls``), URL set fingerprint (``holders``), and blocked count and fraction."""
    agg_exprs = {
        "urls": "count(*)",
        "holders": "bit_xor(key)",
        "support": "count_if(blocked)",
    }
    counts = matches.groupBy(*group_cols).agg(*to_named_columns(agg_exprs))
    return counts.withColumn("confidence", col("support") / col("urls"))
