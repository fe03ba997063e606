"""URL filtering against large tables of allow and block rules, using only built-in expressions.

Testing every rule against every URL would require a cross join. However, a rule contains tokens
(alphanumeric runs) that any matching URL must also contain. Each rule is indexed by its least
frequent token among the URLs. Joining on token yields a few candidate rules per URL, and only their
regexes are evaluated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.frames import text_or_empty, unique_column_name, expand_struct
from shelfwatch.operators.lookup import lookup_join
from shelfwatch.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
MAX_RULES_WITHOUT_TOKEN = 100

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MATCH_ALL_TOKEN = ""

# Patterns for gambling, pill sales, adult sites, link spam, advertising and non-content pages.
DEFAULT_PATTERNS = """
    ^casino^ ^casinos^ ^poker^ ^roulette^ ^jackpot^ ^sportsbook^ ^betting^ ^free^bets^ ^free^spins^
    ^viagra^ ^cialis^ ^cheap^pills^ ^diet^pills^ ^no^prescription^
    ^porn^ ^xxx^ ^escorts^ ^webcam^girls^ ||adult^
    ^spam^farm^ ^link^farm^ ^buy^followers^ ^payday^loans^ ^replica^watches^ ^warez^ ^keygen^
    ||ads^ ||adserver^ ||tracker. ||pixel. /adclick^ /banners/*.gif^ ^popunder^
    /wp-login.php^ /wp-admin/ /cart/add^ ^phpsessid= ^jsessionid= .exe| .apk| .torrent|
    @@||adult^education^ @@/wiki/*^casino^ @@/wiki/casino^ @@/wiki/poker^
""".split()


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from rows of ``action``, ``host`` and ``path``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest match takes precedence. A null path is treated as empty; rows without a host are ignored.
    """
    host = _ascii_lower(F.col("host"))
    path = text_or_empty("path")
    name = F.concat(host, path)
    subdomains, host_boundary = F.lit(r"\A(?:[^/?#]*\.)?"), F.lit(r"(?![^/?#])")
    return rules.filter((F.length("host") > 0) & ~path.rlike("[?#]")).select(
        name.alias("name"),
        "action",
        F.lit(True).alias("is_site"),
        F.length(name).alias("priority"),
        F.concat(
            subdomains, _escape_regex(host), host_boundary, _escape_regex(path)
        ).alias("regex"),
        _extract_complete_tokens(F.concat(F.lit("^"), host, F.lit("^"), path)).alias(
            "tokens"
        ),
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rules from a ``pattern`` column in Adblock-style filter syntax.

    Patterns match case-insensitively anywhere after the scheme. ``*`` is a wildcard and ``^`` is a
    token boundary. A leading ``||`` anchors to the start of the host or one of its labels, and a
    trailing ``|`` to the end of the URL. Patterns block by default; an ``@@`` prefix marks an allow
    rule, which overrides blocking patterns. Null and empty patterns are ignored.
    """
    pattern = F.col("pattern")
    is_exception = pattern.startswith("@@")
    has_host_anchor = pattern.rlike(r"\A(@@)?\|\|")
    has_end_anchor = pattern.endswith("|")
    body = _ascii_lower(F.regexp_replace(pattern, r"\A(@@)?(\|\|)?|\|\z", ""))
    body_regex = F.replace(_escape_regex(body), F.lit(r"\*"), F.lit(".*"))
    regex = F.concat(
        F.when(has_host_anchor, r"(?is)\A(?:[^/?#]*\.)?").otherwise("(?is)"),
        F.replace(body_regex, F.lit(r"\^"), F.lit(r"(?:\A|[^a-z0-9]|\z)")),
        F.when(has_end_anchor, r"\z").otherwise(""),
    )
    boundaries = [
        F.when(anchored, "^").otherwise("")
        for anchored in (has_host_anchor, has_end_anchor)
    ]
    return rules.filter(F.length(body) > 0).select(
        pattern.alias("name"),
        F.when(is_exception, ALLOW).otherwise(BLOCK).alias("action"),
        F.lit(False).alias("is_site"),
        is_exception.cast("int").alias("priority"),
        regex.alias("regex"),
        _extract_complete_tokens(F.concat(boundaries[0], body, boundaries[1])).alias(
            "tokens"
        ),
    )


def compile_default_rules(spark: SparkSession) -> DataFrame:
    """Compile ``DEFAULT_PATTERNS`` into rules."""
    return compile_pattern_rules(
        spark.range(1).select(F.explode(F.lit(DEFAULT_PATTERNS)).alias("pattern"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching site ``rule`` and ``pattern``, and the ``verdict``.

    ``rules`` is any union of ``compile_site_rules`` and ``compile_pattern_rules`` outputs. Site
    rules take precedence over patterns, and unmatched URLs are allowed. Ties resolve to block.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. All rows are
    preserved, each distinct URL is evaluated once, and existing columns with these names are
    replaced.
    """
    join_key = unique_column_name(pages, "address")
    keyed_pages = pages.withColumn(join_key, _normalise_url(text_or_empty(url_col)))
    addresses = materialize(
        keyed_pages.select(F.col(join_key).alias("address")).distinct()
    )
    tokens = F.regexp_extract_all(_ascii_lower(F.col("address")), F.lit("[a-z0-9]+"), 0)
    tokens = F.array_union(tokens, F.array(F.lit(_MATCH_ALL_TOKEN)))
    postings = addresses.select("address", F.explode(tokens).alias("token"))

    sort_key = F.struct("priority", "action", "name")
    best_rules = F.struct(
        F.max(F.when(F.col("is_site"), sort_key)).alias("site"),
        F.max(F.when(~F.col("is_site"), sort_key)).alias("pattern"),
    )
    match_col = unique_column_name(keyed_pages, "winners")
    matches = (
        postings.join(index_rules(rules, postings), "token")
        .filter(F.regexp_like("address", "regex"))
        .groupBy(F.col("address").alias(join_key))
        .agg(best_rules.alias(match_col))
    )
    site = F.col(match_col)["site"]
    pattern = F.col(match_col)["pattern"]
    result = F.struct(
        F.regexp_extract(join_key, r"\A[^/?#]*", 0).alias("host"),
        F.regexp_extract(join_key, r"\A[^/?#]*([^?#]*)", 1).alias("path"),
        site["name"].alias("rule"),
        pattern["name"].alias("pattern"),
        F.coalesce(site["action"], pattern["action"], F.lit(ALLOW)).alias("verdict"),
    )
    return expand_struct(
        lookup_join(keyed_pages, matches, [join_key], "left"), result
    ).drop(join_key, match_col)


def index_rules(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Materialize the rules, each keyed by its least frequent ``token`` in ``postings``.

    Rules without a complete token must be tested against every URL, so their number is capped.
    """
    tokens = F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(
        F.array(F.lit(_MATCH_ALL_TOKEN))
    )
    rule_tokens, metrics = materialize_with_metrics(
        rules.withColumn("token", F.explode(tokens)).drop("tokens").distinct(),
        without_token=f"count_if(token = '{_MATCH_ALL_TOKEN}')",
        unclear=f"count_if(not coalesce(action in ('{ALLOW}', '{BLOCK}'), false))",
    )
    if metrics["unclear"]:
        raise ValueError(f"the action of a rule must be {ALLOW} or {BLOCK}")
    if metrics["without_token"] > MAX_RULES_WITHOUT_TOKEN:
        raise ValueError(
            f"at most {MAX_RULES_WITHOUT_TOKEN} rules may lack a whole token"
        )
    frequencies = postings.groupBy("token").count().join(rule_tokens, "token", "semi")
    rarest_token = F.min_by(
        "token", F.struct(F.coalesce("count", F.lit(0)), "token")
    ).alias("token")
    return materialize(
        lookup_join(rule_tokens, frequencies, ["token"], "left")
        .groupBy("name", "action", "is_site", "priority", "regex")
        .agg(rarest_token)
    )


def _normalise_url(url: Column) -> Column:
    """Strip the scheme and lowercase the host."""
    host, rest = (
        F.regexp_extract(url, "(?s)://([^/?#]*)(.*)", group) for group in (1, 2)
    )
    return F.concat(_ascii_lower(host), rest)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _extract_complete_tokens(rule: Column) -> Column:
    """Extract tokens a URL must contain in full: those with a non-``*`` separator on both sides."""
    token_regex = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
    return F.regexp_extract_all(_ascii_lower(rule), F.lit(token_regex), 0)
