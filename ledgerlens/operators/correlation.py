"""Correlation rules between account groups.

A rule names a left and a right group of accounts by code patterns
(``511*`` = prefix, ``6411`` = exact, alternatives separated by ``|``) and
the expected relation of their monthly changes: ``directional`` (same sign)
or ``inverse`` (opposite signs).  A month breaks the rule when the left side
moved by at least the materiality and the relation does not hold; a side
without any change is always a break.

Plan
----
Patterns are matched against the *distinct* account codes, never against
fact rows: every code is expanded into its prefixes and the match becomes an
equi-join on a match key (``P:<prefix>`` or ``E:<code>``).  The resolved
(rule, side, account) table is bounded by rules x chart of accounts; joining
it to the month-over-month rows is an equi-join on ``account_code``, which
adaptive execution broadcasts when the resolved table is small and otherwise
runs as a sort-merge join with skew splitting (one account code can hold a
large share of the rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULTS, Thresholds, threshold
from ledgerlens.functions.text import strip_ws

INVERSE_WORDS = ("inverse", "opposite", "neg", "negative")
DEFAULT_CAUSE = "Correlation mismatch"
TRIGGER_CORR = "Correlation break"
STATUS_REVIEW = "Needs Review"


# Column names a rule sheet may use for each field, in order of preference.
RULE_COLUMN_ALIASES = {
    "left_patterns": ("left_patterns", "left_pattern", "left_patter", "left"),
    "right_patterns": ("right_patterns", "right_pattern", "right_patter", "right"),
    "cause": ("cause_message", "cause", "message", "notes"),
    "relation": ("relation_type", "relation", "type", "direction"),
}


def canonical_rule_columns(rules: DataFrame) -> DataFrame:
    """Rename the first present alias of each rule field to its canonical name.

    Matching is case-insensitive; a missing cause or relation becomes null
    (the defaults then apply), a missing side leaves every rule without it.
    """
    by_lower = {c.lower(): c for c in rules.columns}
    cols = [F.col(by_lower["rule_id"]).alias("rule_id")] if "rule_id" in by_lower else []
    for field, names in RULE_COLUMN_ALIASES.items():
        found = next((by_lower[n] for n in names if n in by_lower), None)
        cols.append((F.col(found) if found else F.lit(None).cast("string")).alias(field))
    return rules.select(*cols)


def _patterns(side: F.Column, split_commas: bool = False) -> F.Column:
    """Split on '|' (and ',' when asked), trim, drop empties.

    By default a comma stays part of a pattern, so '511*,513*' is one pattern
    that matches nothing.
    """
    parts = F.transform(F.split(side, r"[|,]" if split_commas else r"\|"), lambda p: F.trim(p))
    return F.filter(parts, lambda p: p != "")


def normalise_rules(rules: DataFrame, split_commas: bool = False) -> DataFrame:
    """Clean rule table: pattern arrays, relation word, cause, display label."""
    rules = canonical_rule_columns(rules)
    rel = F.lower(F.trim(F.col("relation")))
    out = rules.select(
        F.col("rule_id").cast("bigint").alias("rule_id"),
        F.coalesce(_patterns(F.col("left_patterns"), split_commas),
                   F.array().cast("array<string>")).alias("left_patterns"),
        F.coalesce(_patterns(F.col("right_patterns"), split_commas),
                   F.array().cast("array<string>")).alias("right_patterns"),
        F.when(rel.isin(*INVERSE_WORDS), "inverse").otherwise("directional").alias("relation"),
        F.coalesce(F.col("cause"), F.lit(DEFAULT_CAUSE)).alias("cause"),
        F.concat(F.col("left_patterns"), F.lit(" ↔ "), F.col("right_patterns")).alias("account_label"))
    return out.filter((F.size("left_patterns") > 0) & (F.size("right_patterns") > 0))


def rule_patterns(norm: DataFrame) -> DataFrame:
    """One row per rule, side and pattern, with its match key."""
    sides = norm.select("rule_id", F.explode(F.array(
        F.struct(F.lit("L").alias("side"), F.col("left_patterns").alias("pats")),
        F.struct(F.lit("R").alias("side"), F.col("right_patterns").alias("pats")))).alias("s"))
    pats = sides.select("rule_id", F.col("s.side").alias("side"),
                        F.explode(F.col("s.pats")).alias("pattern"))
    key = F.when(F.col("pattern").endswith("*"),
                 F.concat(F.lit("P:"), F.expr("substring(pattern, 1, length(pattern) - 1)"))) \
           .otherwise(F.concat(F.lit("E:"), F.col("pattern")))
    return pats.select("rule_id", "side", key.alias("match_key"))


def account_match_keys(accounts: DataFrame) -> DataFrame:
    """Each distinct account code with all keys a pattern could match it by."""
    code = F.col("account_code")
    prefixes = F.transform(F.sequence(F.lit(0), F.length(code)),
                           lambda i: F.concat(F.lit("P:"), F.substring(code, 1, i)))
    keys = F.concat(prefixes, F.array(F.concat(F.lit("E:"), code)))
    return accounts.select("account_code", F.explode(keys).alias("match_key"))


def rule_codes(norm: DataFrame, accounts: DataFrame) -> DataFrame:
    """(rule_id, side, account_code) for every account a side's patterns match."""
    keys = account_match_keys(accounts.select("account_code").distinct())
    pats = rule_patterns(norm)
    return keys.join(pats, "match_key").select("rule_id", "side", "account_code").distinct()


def ledger_accounts(raw: DataFrame) -> DataFrame:
    """Distinct trimmed account codes of all delivered ledger rows."""
    return raw.select(strip_ws(F.col("account_code")).alias("account_code")) \
              .filter(F.col("account_code").isNotNull()).distinct()


def correlation_sums(changes: DataFrame, codes: DataFrame, keys) -> DataFrame:
    """Left and right sums of ``delta_dec`` per rule and ``keys`` (entity, period)."""
    keys = list(keys)
    joined = changes.join(codes, "account_code")
    zero = F.lit(0).cast("decimal(28,2)")
    return joined.groupBy("rule_id", *keys).agg(
        F.coalesce(F.sum(F.when(F.col("side") == "L", F.col("delta_dec"))), zero).alias("l"),
        F.coalesce(F.sum(F.when(F.col("side") == "R", F.col("delta_dec"))), zero).alias("r"))


def is_break(l: F.Column, r: F.Column, relation: F.Column, materiality: F.Column) -> F.Column:
    same = ((l > 0) & (r > 0)) | ((l < 0) & (r < 0))
    opposite = ((l > 0) & (r < 0)) | ((l < 0) & (r > 0))
    ok = F.when(relation == "inverse", opposite).otherwise(same)
    return (F.abs(l.cast("double")) >= materiality) & ~ok


def correlation_break(mom: DataFrame, norm: DataFrame, codes: DataFrame,
                      th: Thresholds = DEFAULTS, thresholds: DataFrame | None = None) -> DataFrame:
    """Months in which a rule's two account groups broke the expected relation.

    ``thresholds`` optionally carries per-subsidiary ``t_<key>`` columns.
    """
    sums = correlation_sums(mom.select("subsidiary", "period", "account_code", "delta_dec"),
                            codes, ["subsidiary", "period"])
    rules = norm.select("rule_id", "relation", "cause", "account_label")
    s = sums.join(rules, "rule_id")
    if thresholds is not None:
        s = s.join(thresholds, "subsidiary", "left")
    mat = threshold(s, "materiality_vnd", th)
    return s.filter(is_break(F.col("l"), F.col("r"), F.col("relation"), mat)).select(
        "rule_id", "subsidiary", "period",
        F.col("l").cast("double").alias("left_delta"), F.col("r").cast("double").alias("right_delta"),
        "relation", F.col("l").cast("bigint").alias("abs_change"),
        F.col("account_label").alias("account"), F.lit(TRIGGER_CORR).alias("trigger"),
        "cause", F.lit(STATUS_REVIEW).alias("status"))
