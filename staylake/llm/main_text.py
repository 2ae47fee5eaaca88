"""Extract the main text of web pages by minimum-cut labelling of their blocks.

A logistic classifier gives each block the log-odds of being content. This becomes the block's
capacity from the source, or to the sink if negative. Blocks that are adjacent or share a container
are connected by edges, which cost more to cut the closer the blocks are in the element tree. The
minimum cut is then the labelling that best agrees with both the classifier and the layout: an
isolated link in an article is retained, and an isolated sentence in a menu is dropped.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from staylake.llm.corpus import repartition_if_small, with_fields
from staylake.llm.min_cut import find_source_side
from staylake.llm.page_layout import PLACED_BLOCK_SCHEMA, extract_placed_blocks
from staylake.llm.words import sizes_to_offsets, make_text_udf

# Classifier features, as SQL expressions over a block.
FEATURES = {
    "bias": "1",
    "log_length": "greatest(-2, least(2, ln(length(block.text) / 60)))",
    "ends_sentence": "int(right(block.text, 1) IN ('.', '!', '?', '。'))",
    "link_share": "pow(block.link_chars / length(block.text), 2)",
    "among_links": "block.among_links",
    "advert_label": "int(block.text RLIKE '(?i)^\\\\W*(advertisement|sponsored( \\\\w+)?)\\\\W*$')",
    "in_furniture": "int(block.in_furniture)",
    "in_core": "int(block.in_core)",
    "in_article": "int(block.in_article IS TRUE)",
    "outside_article": "int(block.in_article IS FALSE)",
    "is_headline": "int(block.is_headline)",
}

# Hand-tuned weights for use without labelled pages. Use ``fit_block_weights`` to train your own.
DEFAULT_WEIGHTS = {
    "bias": -2.5,
    "log_length": 0.7,
    "ends_sentence": 0.5,
    "link_share": -9.0,
    "among_links": -6.0,
    "advert_label": -12.0,
    "in_furniture": -15.0,
    "in_core": 5.0,
    "in_article": 3.0,
    "outside_article": -3.0,
    "is_headline": 14.0,
}

# Penalties, in log-odds, for labelling two blocks differently: a base cost for adjacent blocks, an
# extra cost for proximity in the element tree, and a cost for consecutive blocks in one container.
ADJACENT_COST = 0.5
NEARNESS_COST = 1.0
SIBLING_COST = 1.0
# Capacities are scaled to integer hundredths so that the flow computation is exact.
_UNITS = 100


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Add each page's main ``text`` and its length ``n_chars``, without a shuffle.

    The text is the content blocks in page order, one per line, with character references decoded
    and whitespace collapsed. A line break tag ends a block. Pages are never truncated, malformed
    HTML is parsed as in a browser, and null, empty or boilerplate-only pages yield ``''``.
    Blocks equally likely to be content or boilerplate are dropped. Duplicate rows are preserved.
    """
    # The output column temporarily holds the parsed blocks until they are concatenated.
    parsed = with_fields(
        repartition_if_small(pages), F.struct(page_blocks(html_col).alias("text"))
    )
    log_odds = " + ".join(
        f"double({weights[name]}) * {FEATURES[name]}" for name in FEATURES
    )
    graph = F.expr(f"""transform(text, block -> struct(
        int({_UNITS} * ({log_odds})) AS terminal,
        int({_UNITS} * ({ADJACENT_COST}D + {NEARNESS_COST}D * 2 / greatest(block.hops, 2))) AS tie,
        coalesce(block.sibling, -1) AS sibling))""")
    is_content = F.arrow_udf(_label_blocks_by_min_cut, "array<boolean>")(graph)
    lines = F.zip_with(
        F.col("text.text"), is_content, lambda line, keep: F.when(keep, line)
    )
    extracted = with_fields(parsed, F.struct(F.array_join(lines, "\n").alias("text")))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def page_blocks(html_col: str) -> Column:
    """Parse an HTML column into an array of ``page_layout.PlacedBlock`` structs."""
    return_type = f"array<{PLACED_BLOCK_SCHEMA}>"
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_placed_blocks(html or "") for html in pages.to_pylist()],
            arrow_type,
        )

    return make_text_udf(parse_pages, return_type)(F.make_valid_utf8(html_col))


def fit_block_weights(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> dict[str, float]:
    """Fit the classifier weights on all pages with ground-truth main text (one block per line)."""
    blocks = pages.where(F.col(text_col).isNotNull()).select(
        F.explode(page_blocks(html_col)).alias("block"),
        F.split(text_col, "\n").alias("lines"),
    )
    feature_values = F.array(
        *(F.expr(f"double({feature})") for feature in FEATURES.values())
    )
    training_data = blocks.select(
        array_to_vector(feature_values).alias("features"),
        F.array_contains("lines", F.col("block.text")).cast("double").alias("label"),
    )
    estimator = LogisticRegression(
        fitIntercept=False, standardization=False, regParam=1e-5
    )
    return dict(
        zip(FEATURES, estimator.fit(training_data).coefficients.toArray().tolist())
    )


def _label_blocks_by_min_cut(graphs: pa.Array) -> pa.Array:
    terminals, adjacency_costs, siblings = (
        field.to_numpy().tolist() for field in graphs.flatten().flatten()
    )
    offsets = sizes_to_offsets(graphs.value_lengths().to_numpy()).tolist()
    sibling_cost = round(_UNITS * SIBLING_COST)
    labels = []
    for start, stop in pairwise(offsets):
        edges = [
            (node - 1, node, cost)
            for node, cost in enumerate(adjacency_costs[start:stop])
            if node
        ]
        edges += [
            (sibling, node, sibling_cost)
            for node, sibling in enumerate(siblings[start:stop])
            if sibling >= 0
        ]
        labels.append(find_source_side(terminals[start:stop], edges))
    return pa.array(labels, pa.list_(pa.bool_()))
