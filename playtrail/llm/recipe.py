"""The standard training mix: source-to-domain mapping and sampling weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from playtrail.llm.mixing import MixLevel, MixRecipe

# The curated sources of each domain. Any other source is part of the web crawl.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "encyclopedias": ("src8", "src9"),
}
OTHER_DOMAIN = "web"

STANDARD_MIX = MixRecipe(
    levels=(
        MixLevel(
            "domain", {"web": 0.45, "books": 0.2, "news": 0.15, "encyclopedias": 0.2}
        ),
        MixLevel("lang", {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}, default=0.02),
        MixLevel("source"),
    ),
    scale=0.8,
    max_epochs=2,
)


def source_domain() -> Column:
    """Map a row's ``source`` to its domain."""
    cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return coalesce(*cases, lit(OTHER_DOMAIN)).alias("domain")
