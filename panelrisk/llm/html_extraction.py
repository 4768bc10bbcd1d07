"""Extract the main text of web pages by inferring each site's template from equivalence classes.

This follows A. Arasu and H. Garcia-Molina, "Extracting Structured Data from Web Pages" (2003).

1. Tokens that occur equally often on each page of a host form an *equivalence class*. A token's
   occurrence vector is stored as an order-independent hash, so it can be aggregated across tasks
   for a host of any size.
2. A frequent class is *valid* if it has the same token order and the same position within another
   class on nearly all of its pages. The nested valid classes form the template.
3. The remaining page content fills the template's slots. The slot with the most prose across the
   host is the article.
4. Pages without that slot use a different layout. They form a new page group (``family``), which
   is processed like a separate host. This repeats until no groups remain.

Every page of a host is used, and each task processes only a subset. Semantic tags and class names
identify boilerplate with variable text, and are the fallback for hosts with too few pages. They
never cause the element containing the main slot to be removed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.arrays import arrow_schema, chunk_slices, chunked_text_udf
from panelrisk.llm.html_templates import (
    EquivalenceClasses,
    Template,
    get_main_text,
    select_template,
)
from panelrisk.llm.html_tokens import Page
from panelrisk.llm.tables import join_sized_lookup, column, fingerprint, text_or_empty
from panelrisk.operators.frames import stored, union_all

HOST_BYTES = 1 << 16

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"

_SKELETON = "page long, tokens array<long>, nths array<int>, weights array<int>"
_TEMPLATE = "template string, main_slots array<long>"
_SIGHTING = (
    "family string, vector long, slot long, order array<long>, parent long, amount long"
)

# The slot id of each token in a skeleton. For a first occurrence, it equals the token itself.
_SLOTS = "zip_with(tokens, nths, (token, nth) -> token ^ shiftleft(nth, 1))"


@dataclass(frozen=True)
class Evidence:
    """Thresholds for including an equivalence class in a template.

    A class must occur on at least ``min_pages`` pages and ``min_share`` of its family's pages, with
    the same arrangement on ``min_agreement`` of those. Pages with the same article count once.
    """

    min_pages: int = 3
    min_share: float = 0.1
    min_agreement: float = 0.8


def extract_main_text(
    pages: DataFrame,
    thresholds: Evidence = Evidence(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    host_bytes: int = HOST_BYTES,
) -> DataFrame:
    """Return the id, URL and extracted main ``text`` for each row of ``pages``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in page order with a blank line. Null or empty HTML and boilerplate-only pages
    produce empty text. A page whose URL is null or has no host is processed on its own. Pages are
    never truncated. Ties for the main slot are broken by most prose on the page, then by earliest
    position. Duplicate rows are preserved, ids may be null, other columns are ignored, and empty
    input returns no rows.

    If a host's templates fit in ``host_bytes``, they are all attached to each of its pages.
    Otherwise, a join selects the few relevant to each page. This does not affect the result.
    """

    def extract_texts(html_sources: pa.Array, templates: pa.Array) -> pa.Array:
        parse_templates = lru_cache(
            lambda lines: list(map(Template.from_json, lines.splitlines()))
        )
        rows = zip(
            map(Page, html_sources.to_pylist()), templates.fill_null("").to_pylist()
        )
        texts = [
            get_main_text(page, select_template(page, parse_templates(lines)))
            for page, lines in rows
        ]
        return pa.array(texts, pa.string())

    templates = infer_templates(pages, thresholds, url_column, html_column)
    rows = pages.select(
        column(id_column).alias("id"),
        column(url_column).alias("url"),
        _extract_host(url_column).alias("host"),
        text_or_empty(html_column).alias("html"),
    )
    return _with_templates(rows, templates, host_bytes).select(
        F.col("id").alias(id_column),
        F.col("url").alias(url_column),
        chunked_text_udf(extract_texts, "string")("html", "templates").alias("text"),
    )


def infer_templates(
    pages: DataFrame,
    thresholds: Evidence = Evidence(),
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Infer a ``template`` and its ``main_slots`` per layout of each ``host`` with enough pages.

    The template is serialized as JSON. ``rank`` orders a host's layouts, with the main one first.
    """
    skeletons = _extract_skeletons(pages, url_column, html_column).withColumnRenamed(
        "host", "family"
    )
    template_dfs = []
    while not template_dfs or not skeletons.isEmpty():
        tokens = _find_shared_tokens(skeletons, thresholds)
        templates = _build_templates(
            skeletons, _find_frequent_classes(tokens), thresholds
        )
        template_dfs.append(templates.withColumn("turn", F.lit(len(template_dfs))))
        skeletons = _regroup_unmatched_pages(skeletons, tokens, templates, thresholds)
    return union_all(template_dfs).selectExpr(
        "substring_index(family, '/', 1) AS host",
        "struct(turn, -family_pages AS rarity, family) AS rank",
        "template",
        "main_slots",
    )


def _with_templates(
    rows: DataFrame, templates: DataFrame, host_bytes: int
) -> DataFrame:
    """Add each page's candidate ``templates``, keeping their size bounded as the host grows."""
    exceeds_limit = F.expr(
        f"count(*) > 1 AND sum(octet_length(template)) > {host_bytes} AS is_varied"
    )
    oversized_hosts = stored(
        templates.groupBy("host").agg(exceeds_limit).filter("is_varied"), "varied-hosts"
    )
    salt_columns = ["id", "url"]
    if oversized_hosts.isEmpty():
        return join_sized_lookup(
            rows, _collect_templates(templates, "host"), ["host"], salt_columns, "left"
        )
    flagged_rows = join_sized_lookup(
        rows, oversized_hosts, ["host"], salt_columns, "left"
    )
    per_host = _collect_templates(
        templates.join(oversized_hosts, "host", "left_anti"), "host"
    )
    regular_rows = join_sized_lookup(
        flagged_rows.filter("is_varied IS NULL"),
        per_host,
        ["host"],
        salt_columns,
        "left",
    )
    oversized_host_rows = flagged_rows.filter("is_varied").withColumn(
        "source", fingerprint(F.col("html"))
    )
    per_page = _shortlists(
        oversized_host_rows, templates.join(oversized_hosts, "host", "left_semi")
    )
    return regular_rows.unionByName(
        join_sized_lookup(
            oversized_host_rows, per_page, ["host", "source"], salt_columns
        ).drop("source")
    )


def _shortlists(rows: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the candidate ``templates`` for each page, keyed by ``host`` and ``source``.

    The join key ``clue`` is a main slot or a constant, and maps to the top-ranked template that has
    it. Every page and template also gets the sentinel key 0, which maps to the host's main layout.
    """
    keys_expr = "concat(array(0L), main_slots, from_json(template, 'constants array<long>').constants)"
    template_keys = templates.selectExpr(
        "host", "rank", f"explode({keys_expr}) AS clue"
    )
    best_ranks = template_keys.groupBy("host", "clue").agg(F.min("rank").alias("rank"))
    skeletons = rows.select("host", "source", _skeleton_column()).select(
        "host", "source", "skeleton.*"
    )
    page_keys = skeletons.selectExpr(
        "host", "source", f"array_append({_SLOTS}, 0L) AS clues"
    ).distinct()
    page_keys = stored(page_keys, "clues").selectExpr(
        "host", "source", "explode(clues) AS clue"
    )
    candidate_ranks = (
        join_sized_lookup(page_keys, best_ranks, ["host", "clue"], ["source"])
        .drop("clue")
        .distinct()
    )
    candidates = join_sized_lookup(
        candidate_ranks, templates.drop("main_slots"), ["host", "rank"], ["source"]
    )
    return _collect_templates(candidates, "host", "source")


def _collect_templates(templates: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each key's ``templates`` into a newline-delimited string, ordered by rank."""
    ranked = F.expr("sort_array(collect_list(struct(rank, template)))")
    return templates.groupBy(*keys).agg(
        F.array_join(ranked["template"], "\n").alias("templates")
    )


def _build_templates(
    skeletons: DataFrame, classes: DataFrame, thresholds: Evidence
) -> DataFrame:
    """Build one ``template`` per ``family``, with its ``main_slots`` and ``family_pages`` count."""
    observations = _extract_page_observations(
        join_sized_lookup(skeletons, classes, ["family"], ["page"])
    )
    total_amount = F.sum("amount").alias("amount")
    totals = observations.groupBy("family", "vector", "slot", "order", "parent").agg(
        total_amount
    )
    most_common = F.max(F.struct("amount", "order", "parent")).alias("usual")
    stats = totals.groupBy("family", "vector", "slot").agg(most_common, total_amount)
    is_valid = f"usual.order IS NOT NULL AND usual.amount >= {thresholds.min_agreement} * amount"
    family_stats = stats.groupBy("family").agg(
        F.expr(f"collect_list(usual) FILTER (WHERE {is_valid}) AS valid"),
        F.expr(
            "collect_list(struct(slot, amount AS prose)) FILTER (WHERE slot >= 0) AS slots"
        ),
    )
    template_type = pa.struct(arrow_schema(_TEMPLATE))

    @F.arrow_udf(_TEMPLATE)
    def assemble_templates(*columns: pa.Array) -> pa.Array:
        family_templates = (
            Template.of_site(*(value.as_py() for value in row)) for row in zip(*columns)
        )
        return pa.array(
            [
                (template.to_json(), template.main_slots())
                for template in family_templates
            ],
            template_type,
        )

    templates = classes.join(family_stats, "family").select(
        "family",
        F.array_max("classes.pages").alias("family_pages"),
        assemble_templates("classes", "valid", "slots").alias("nested"),
    )
    return stored(templates.select("family", "family_pages", "nested.*"), "templates")


def _regroup_unmatched_pages(
    skeletons: DataFrame, tokens: DataFrame, templates: DataFrame, thresholds: Evidence
) -> DataFrame:
    """Reassign skeletons that do not match their template to new families named ``<old>/<box>``.

    If a template matches no page, its family may mix many layouts that are each too rare to detect.
    Those pages are split by their most common container element (``box``) below the frequency
    threshold. Each new family is smaller than its parent, so inference terminates.
    """
    with_main_slots = join_sized_lookup(
        skeletons, templates.drop("template"), ["family"], ["page"]
    )
    unmatched = with_main_slots.filter(
        f"NOT arrays_overlap({_SLOTS}, main_slots)"
    ).drop("main_slots")
    unmatched = stored(unmatched, "unfit-skeletons")
    if unmatched.isEmpty():
        return unmatched.drop("family_pages")
    unmatched_families = (
        unmatched.groupBy("family", "family_pages")
        .count()
        .filter("count = family_pages")
    )
    rare_tokens = join_sized_lookup(
        tokens.filter("NOT is_frequent"),
        unmatched_families.select("family"),
        ["family"],
        ["token"],
    )
    explode_expr = "inline(arrays_zip(tokens, nths, weights)) AS (token, nth, weight)"
    is_container_start = "token % 2 = 0 AND weight = 1 AND nth = 0"
    containers = unmatched.selectExpr("family", "page", explode_expr).filter(
        is_container_start
    )
    split_keys = (
        join_sized_lookup(
            containers,
            rare_tokens.select("family", "token", "pages"),
            ["family", "token"],
            ["page"],
        )
        .groupBy("family", "page")
        .agg(F.max(F.struct("pages", "token"))["token"].alias("box"))
    )
    new_family = F.expr("concat(family, '/', coalesce(box, 0))")
    regrouped = unmatched.join(split_keys, ["family", "page"], "left").withColumn(
        "family", new_family
    )
    regrouped = stored(regrouped, "divided-skeletons")
    family_sizes = regrouped.groupBy("family", "family_pages").count()
    eligible_families = family_sizes.filter(
        f"count >= {thresholds.min_pages} AND count < family_pages"
    ).select("family")
    remaining = join_sized_lookup(
        regrouped, eligible_families, ["family"], ["page"]
    ).select(skeletons.columns)
    return stored(remaining, "skeletons")


def _extract_host(url_column: str) -> Column:
    return F.nullif(
        F.lower(F.regexp_extract(text_or_empty(url_column), _HOST, 1)), F.lit("")
    )


def _skeleton_column() -> Column:
    """Parse the ``html`` column into a ``skeleton`` struct, the page's tokenized representation."""
    skeleton_type = pa.struct(arrow_schema(_SKELETON))

    def parse_skeletons(html_sources: pa.Array) -> pa.Array:
        parsed = map(Page, html_sources.to_pylist())
        return pa.array(
            [(p.identity(), p.tokens, p.nths, p.weights()) for p in parsed],
            skeleton_type,
        )

    return chunked_text_udf(parse_skeletons, _SKELETON)("html").alias("skeleton")


def _extract_skeletons(
    pages: DataFrame, url_column: str, html_column: str
) -> DataFrame:
    """Tokenize pages and deduplicate by ``host`` and article. Tokens are much smaller than HTML."""
    pages_with_host = pages.select(
        _extract_host(url_column).alias("host"),
        text_or_empty(html_column).alias("html"),
    )
    skeletons = pages_with_host.filter("host IS NOT NULL").select(
        "host", _skeleton_column()
    )
    deduplicated = skeletons.groupBy("host", "skeleton.page").agg(
        F.min("skeleton").alias("skeleton")
    )
    return stored(deduplicated.select("host", "skeleton.*"), "skeletons")


def _find_shared_tokens(skeletons: DataFrame, thresholds: Evidence) -> DataFrame:
    """Return tokens on at least ``min_pages`` pages of a ``family``, with an ``is_frequent`` flag."""
    explode_expr = "inline(arrays_zip(tokens, nths)) AS (token, nth)"
    occurrences = skeletons.selectExpr("family", "page", explode_expr)
    tokens = occurrences.groupBy("family", "token").agg(
        F.expr("bit_xor(xxhash64(page, nth)) AS vector"),
        F.expr("count_if(nth = 0) AS pages"),
        F.expr("count(*) AS total"),
        F.expr("max(nth) + 1 AS most"),
    )
    families = skeletons.groupBy("family").agg(F.count("*").alias("family_pages"))
    families = families.filter(F.col("family_pages") >= thresholds.min_pages)
    tokens = stored(
        tokens.filter(F.col("pages") >= thresholds.min_pages), "shared-tokens"
    )
    is_frequent = F.expr(f"pages >= {thresholds.min_share} * family_pages")
    return join_sized_lookup(tokens, families, ["family"], ["token"]).withColumn(
        "is_frequent", is_frequent
    )


def _find_frequent_classes(tokens: DataFrame) -> DataFrame:
    """Collect, per ``family``, the tokens of the frequent ``classes`` that include an HTML element.

    The token count per family is bounded by its average tokens per page divided by ``min_share``.
    Text whose occurrence vector matches no element is treated as a quoted passage and excluded.
    """
    frequent_tokens = tokens.filter("is_frequent")
    token_struct = "struct(token, vector, pages, total, most, most > 1 AND total = pages * most AS fixed)"
    classes = frequent_tokens.groupBy("family", "vector").agg(
        F.collect_list(F.expr(token_struct)).alias("tokens"),
        F.min("token").alias("lowest"),
    )
    family_tokens = F.flatten(F.collect_list("tokens")).alias("classes")
    return stored(
        classes.filter("lowest < 0").groupBy("family").agg(family_tokens), "classes"
    )


def _extract_page_observations(skeletons: DataFrame) -> DataFrame:
    """For each page, emit a row per class with its arrangement and per slot with its prose weight."""
    schema = arrow_schema(_SIGHTING)

    def iter_observations(chunk: pa.RecordBatch) -> Iterator[tuple]:
        classes_by_family = {}
        columns = (
            chunk[name].to_pylist() for name in ("family", "tokens", "nths", "weights")
        )
        for row_index, (family, tokens, occurrence_indices, weights) in enumerate(
            zip(*columns)
        ):
            if family not in classes_by_family:
                classes_by_family[family] = EquivalenceClasses(
                    chunk["classes"][row_index].as_py()
                )
            for vector, arrangement in (
                classes_by_family[family].arrangements(tokens).items()
            ):
                yield family, vector, None, *(arrangement or (None, None)), 1
            for slot, prose_weight in (
                classes_by_family[family]
                .slot_prose(tokens, occurrence_indices, weights)
                .items()
            ):
                yield family, None, slot, None, None, prose_weight

    def extract_observations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunk_slices(
                8 * batch["tokens"].value_lengths().to_numpy()
            ):
                if rows := list(iter_observations(batch[chunk_slice])):
                    yield pa.record_batch(list(zip(*rows)), schema=schema)

    return skeletons.mapInArrow(extract_observations, _SIGHTING)
