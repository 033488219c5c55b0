"""Allow or block URLs using a few hand-written rules and a large blocklist of domains and pages.

The blocklist is never joined to the pages. It is compiled into a Bloom filter cascade over all lookup keys of
the corpus's URLs, which makes each lookup exact and local to its task.
"""

import string
from collections.abc import Iterable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_prepend,
    array_repeat,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from ebbwatch.llm.batches import sanitize_text
from ebbwatch.llm.bloom import build_cascade, make_first_match_udf
from ebbwatch.llm.frames import build_shard_filters
from ebbwatch.sources.scratch import materialize

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths with the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is none."""
    return _ascii_lower(regexp_extract(sanitize_text(url), _HOST_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if the URL has no `://`."""
    return regexp_extract(sanitize_text(url), _HOST_PATH_PATTERN, 2)


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_keys_per_shard: int = 20_000_000,
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule`, `listed_key` and `verdict` columns, based on `url`.

    The longest matching rule takes precedence, with ties going to the earlier rule. If no rule matches, a URL is
    blocked when the `key` column of `blocklist` contains its page (`host/path`), its domain or a parent domain;
    `listed_key` is the most specific match. A null URL, or one without `://`, has an empty host and path
    and is allowed. Null and duplicate keys have no effect, and either input may be empty. Hosts and
    paths may have any length. Duplicate rows get the same verdict, and other columns are preserved.

    Each broadcast cascade holds at most `max_keys_per_shard` keys, at 2 to 10 bytes per key. A larger blocklist
    is split into shards, and the pages are materialized between shards.
    """
    key = col("key")
    domain = substring_index(key, "/", 1)
    normalized_key = concat(_ascii_lower(domain), substr(key, length(domain) + 1))
    blocked_keys = (
        blocklist.select(normalized_key.alias("key")).filter(key != "").distinct()
    )
    df = pages.withColumns(
        {
            "host": extract_host("url"),
            "path": extract_path("url"),
            "listed_key": lit(None).cast("string"),
        }
    )
    max_domain_length = (
        blocklist.filter(~key.contains("/")).agg(F.max(length(key))).first()[0] or 0
    )
    lookup_keys = _build_lookup_keys(col("host"), col("path"), max_domain_length)
    corpus_keys = df.select(explode(lookup_keys).alias("key"))
    for shard_index, shard_filter in enumerate(
        build_shard_filters(blocked_keys, key, lit(1), max_keys_per_shard)
    ):
        lookup_udf = make_first_match_udf(
            pages.sparkSession,
            build_cascade(
                blocked_keys.filter(shard_filter), corpus_keys.filter(shard_filter)
            ),
        )
        df = (materialize(df) if shard_index else df).withColumn(
            "listed_key", _pick_longer_key("listed_key", lookup_udf(lookup_keys))
        )

    rule = _match_rule(col("host"), col("path"), rules)
    blocklist_verdict = when(col("listed_key").isNull(), "allow").otherwise("block")
    return df.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], blocklist_verdict)}
    )


def build_keyword_blocklist(pages: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Build a blocklist of the corpus's domains that contain a keyword as a dot- or hyphen-delimited token."""
    domains = pages.select(_normalize_host(extract_host("url")).alias("key"))
    return domains.filter(
        arrays_overlap(
            split("key", r"[.\-]"), lit(list(keywords)).cast("array<string>")
        )
    ).distinct()


def _build_lookup_keys(host: Column, path: Column, max_domain_length: int) -> Column:
    """Build a URL's blocklist lookup keys, ordered from its page to its top-level domain.

    Domains longer than `max_domain_length` cannot match, so the host is truncated. This bounds the number of
    keys for hosts with very many labels.
    """
    domain = right(_normalize_host(host), lit(max_domain_length + 1))
    num_labels = regexp_count(domain, lit(r"\.")) + 1
    suffixes = transform(
        array_repeat(domain, num_labels),
        lambda name, index: _domain_suffix(name, index + 1),
    )
    return array_prepend(
        reverse(suffixes),
        concat(_normalize_host(host), when(path == "", "/").otherwise(path)),
    )


def _domain_suffix(domain: Column, num_labels: Column) -> Column:
    return call_function("substring_index", domain, lit("."), -num_labels)


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot so that they cannot be used to bypass the blocklist."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", "")


def _pick_longer_key(first: Column | str, second: Column) -> Column:
    candidates = transform(
        array(first, second), lambda key: struct(length(key), key.alias("key"))
    )
    return array_max(candidates)["key"]


def _match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
