"""URL classification using pattern rules, each indexed by its rarest literal token.

URLs are joined to candidate rules by token, and only the candidates' regexes are evaluated. The
cost per URL is therefore nearly independent of the rules table, which can be of any size.

Patterns are matched case-sensitively against the URL after `://`, with the host lowercased:

    ||  at the start: the start of the host or of one of its parent domains
    |   at the start or end: the start or end of the URL
    ^   any non-alphanumeric character, or either end of the URL
    *   any text
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.frames import join_lookup, lower_ascii, null_to_empty, store

# Fallback token added to every URL. Rules without a complete literal token are indexed under it.
ANY_TOKEN = ""

_URL_PATTERN = r"(?s)://([^/?#]*)(([^?#]*).*)"
_SUBDOMAINS_PATTERN = r"(?:[^/?#]*?\.)??"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# An alphanumeric run at an unanchored end or next to a wildcard may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = rf"(?<=[^A-Za-z0-9*]){_TOKEN_PATTERN}(?=[^A-Za-z0-9*])"


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, group)


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 3)


def _pattern_to_regex(pattern: Column) -> Column:
    """Convert a rule pattern to a regex that runs in time linear in the URL length.

    Each segment between wildcards becomes an atomic group that takes its earliest match. This
    leaves the most input for the next segment, so no backtracking is needed.
    """
    body = F.regexp_replace(pattern, r"\A\|\|?|\|\z", "")
    body = F.regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = F.replace(body, F.lit("^"), F.lit(r"(?:\A|\P{Alnum}|\z)"))
    prefix = F.when(pattern.startswith("||"), _SUBDOMAINS_PATTERN).when(
        ~pattern.startswith("|"), ".*?"
    )
    suffix = F.when(pattern.rlike(r"[^|]\|\z"), r"\z")
    segments = F.regexp_replace(body, r"\*+", ")(?>.*?")
    return F.concat_ws("", F.lit(r"(?s)\A(?>"), prefix, segments, suffix, F.lit(")"))


def _explode_tokens(url_col: str) -> Column:
    tokens = F.regexp_extract_all(url_col, F.lit(_TOKEN_PATTERN), 0)
    return F.explode(F.array_union(tokens, F.array(F.lit(ANY_TOKEN)))).alias("token")


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from `sites` (`host`, `path`, `verdict`), giving longer rules higher priority.

    Each rule is named `host/path` and matches its host and all subdomains by path prefix. The
    rule's path must start with `/`. A `*`, `^` or trailing `|` is interpreted as pattern syntax.
    """
    rule_name = F.concat(lower_ascii(F.col("host")), "path")
    return sites.select(
        rule_name.alias("rule"),
        F.concat(F.lit("||"), rule_name).alias("pattern"),
        "verdict",
        F.length(rule_name).alias("priority"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its least frequent `token` in `url_tokens` and add its `regex`."""
    columns = ["rule", "pattern", "verdict", "priority"]
    literal_token = F.explode_outer(
        F.regexp_extract_all("pattern", F.lit(_WHOLE_TOKEN_PATTERN), 0)
    )
    token_rank = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rules.dropna(subset=["pattern", "verdict"])
        .select(*columns, literal_token.alias("token"))
        .join(url_tokens.groupBy("token").count(), "token", "left")
        .groupBy(*columns)
        .agg(F.coalesce(F.min(token_rank)["token"], F.lit(ANY_TOKEN)).alias("token"))
        .withColumn("regex", _pattern_to_regex(F.col("pattern")))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each `url`, and its best match's `rule`, `pattern` and `verdict`.

    `rules` has those three columns and a `priority`. The highest priority wins; ties prefer `block`
    over `allow`, then the rule name that sorts last. Unmatched URLs get the `default` verdict. A
    null URL, or one without `://`, has an empty host and path. Rules with a null pattern or verdict
    are ignored.

    Each distinct URL is classified once. The index is materialized first, so Spark broadcasts it
    only if it is small; otherwise adaptive query execution handles the skew from common tokens.
    """
    normalized_url = F.concat(extract_host("url"), _extract_url_part("url", 2))
    distinct_urls = store(
        pages.select(normalized_url.alias("target")).distinct(), "urls"
    )
    url_tokens = distinct_urls.select("target", _explode_tokens("target"))
    best_matches = (
        url_tokens.join(store(index_rules(rules, url_tokens), "url-rules"), "token")
        .filter(F.regexp_like("target", F.col("regex")))
        .groupBy("target")
        .agg(F.max(F.struct("priority", "verdict", "rule", "pattern")).alias("best"))
    )
    return join_lookup(
        pages,
        best_matches.select("target", "best.*"),
        lambda best_match: best_match["target"] == normalized_url,
        lambda best_match: {
            "host": extract_host("url"),
            "path": extract_path("url"),
            "rule": best_match["rule"],
            "verdict": F.coalesce(best_match["verdict"], F.lit(default)),
            "pattern": best_match["pattern"],
        },
    )
