"""URL filtering with a small set of site rules and an arbitrarily large blocklist of individual URLs.

The blocklist is loaded into a blocked Bloom filter. Nearly all pages miss the filter and are classified without a
shuffle. Only candidate matches are shuffled, into an exact hash join that removes the false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bloom import MAX_BLOCKS, bloom_join
from tillbook.llm.rows import unpack_row
from tillbook.llm.urls import canonical_url, extract_host, extract_path


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a lowercase host and its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host followed by the path, such as ``example.com/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` to every page. Both inputs need a ``url`` column.

    The longest matching rule applies, with ties going to the first. If no rule matches, ``rule`` is null and the page
    is blocked if and only if its canonical URL is on the blocklist. A URL that is null or lacks ``://`` gets an empty
    host and path and is allowed; on the blocklist it is ignored. Duplicate pages are preserved, and blocklist entries
    are deduplicated. Either input may be empty. Existing columns with the new names are overwritten; others are kept.
    """
    blocked_urls = (
        blocklist.select(canonical_url("url").alias("key")).dropna().distinct()
    )
    joined = bloom_join(
        pages, canonical_url("url"), blocked_urls, max_blocks=max_blocks
    )
    url_columns = {
        "host": extract_host("row.url"),
        "path": extract_path("row.url"),
        "listed": F.col("partner").isNotNull(),
    }

    rule_decisions = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    blocklist_decision = F.array(
        F.lit(None).cast("string"), F.when(F.col("listed"), "block").otherwise("allow")
    )
    classified = joined.withColumns(url_columns).withColumn(
        "decision", F.coalesce(*rule_decisions, blocklist_decision)
    )
    return unpack_row(
        classified,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("decision")[0],
        listed=F.col("listed"),
        verdict=F.col("decision")[1],
    )
