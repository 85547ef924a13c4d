"""Ready-to-run jobs: each reads the crawl tables from a folder and returns its result.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds the tables
as ``<name>.parquet``. Jobs with side outputs (archives, term tables, seen-set
versions, crawl state, exported files, stream checkpoints) write them under
the session's shared work folder (``spark.checkpoint.dir``), in a fresh
location per call, and return what they wrote, read back.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlspan.operators import browsable as BR
from crawlspan.operators import frontier as FR
from crawlspan.operators import index as IX
from crawlspan.operators import links as LK
from crawlspan.operators import pages as PG
from crawlspan.operators import rank as RK
from crawlspan.operators import recrawl as RC
from crawlspan.operators import redirects as RD
from crawlspan.operators import reports as RP
from crawlspan.operators import repair as RR
from crawlspan.operators import search as SR
from crawlspan.operators import seen as SN
from crawlspan.operators import text as TX
from crawlspan.plans import backlog as BL
from crawlspan.plans import crawl as CR
from crawlspan.plans import fetching as FC
from crawlspan.sources import archive as AR
from crawlspan.sources import versioned
from crawlspan.sources.tables import read_table
from crawlspan.session import new_output
from crawlspan.streaming import fetches as SF
from crawlspan.streaming import links as SL

log = logging.getLogger(__name__)

DEFAULT_AS_OF = datetime(2026, 5, 1, tzinfo=timezone.utc)


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _fr(spark: SparkSession, d: str) -> DataFrame:
    return _t(spark, d, "fetch_results")


# ---------------------------------------------------------------- fetch results

def ok_pages(spark: SparkSession, d: str) -> DataFrame:
    """Fetch rows that are good pages (status 200, no error), each fetch once."""
    return PG.ok_pages(_fr(spark, d))


def fetch_failures(spark: SparkSession, d: str) -> DataFrame:
    """Every fetch that is not a good page, with its error text or status as the reason."""
    return PG.fetch_failures(_fr(spark, d))


def url_keys(spark: SparkSession, d: str) -> DataFrame:
    """Each fetched URL with its key, the hex SHA-256 of the exact URL string."""
    return PG.url_keys(_fr(spark, d))


def pages_as_of(spark: SparkSession, d: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each URL's latest fetch at or before ``as_of``, with a digest of its body, for audits."""
    return PG.pages_as_of(_fr(spark, d), as_of)


def latest_captures(spark: SparkSession, d: str, path: str | None = None) -> DataFrame:
    """Merge the given fetches into the captures table at ``path`` and return it: the latest fetch of each URL.

    Only captures that changed are written, as a new part beside the earlier ones, so a run costs what it brings.
    Readers take the latest row of each URL over all complete parts; the order of merges doesn't matter.
    """
    table = path or new_output(spark, "latest_captures")
    found, known = PG.latest_captures(_fr(spark, d)), versioned.read_all(spark, table)
    if known is not None:
        found = found.join(known.select("url", "fetch_id"), ["url", "fetch_id"], "left_anti")
    versioned.write_version(found, table)
    parts = versioned.read_all(spark, table)
    return parts if known is None else PG.newest_captures(parts)


def validate_fetch_results(spark: SparkSession, d: str, path: str | None = None) -> DataFrame:
    """Check rows; rows with a problem go to a quarantine table, the rest pass on unchanged.

    One write, partitioned by outcome, produces both tables without caching the
    input: ``<path>/checked/passed=false`` is the quarantine (with ``problem``),
    ``<path>/checked/passed=true`` holds the passing rows, unchanged apart from a
    ``problem`` column that is null for all of them.
    Returns (fetch_id, problem) read back from what was written.
    """
    checked = PG.validate_fetch_results(_fr(spark, d))
    out = path or new_output(spark, "validate_fetch_results")
    checked.withColumn("passed", F.col("problem").isNull()).write.partitionBy("passed").parquet(f"{out}/checked")
    return spark.read.parquet(f"{out}/checked").select("fetch_id", "problem")


def changed_pages(spark: SparkSession, d: str) -> DataFrame:
    """Consecutive good fetches of a URL whose bodies differ, with the size change."""
    return PG.changed_pages(_fr(spark, d))


def recrawl_plan(spark: SparkSession, d: str, as_of: datetime = datetime(2026, 7, 1, tzinfo=timezone.utc), path: str | None = None) -> DataFrame:
    """How likely each page has changed by ``as_of``, written as the next frontier at ``path``, likeliest change first."""
    out = path or new_output(spark, "recrawl_plan")
    versioned.write_version(RC.change_history(_fr(spark, d), as_of), f"{out}/history")
    plan = RC.recrawl_plan(versioned.read_latest(spark, f"{out}/history"), as_of)
    first = [F.col("p_changed").desc_nulls_last(), F.col("url")]
    versioned.write_version(plan.repartitionByRange(*first).sortWithinPartitions(*first), f"{out}/frontier")
    return versioned.read_latest(spark, f"{out}/frontier")


def host_fetch_summary(spark: SparkSession, d: str) -> DataFrame:
    """Crawl health per stored host: fetches, good pages, failures, URLs, body bytes."""
    return RP.host_fetch_summary(_fr(spark, d))


def run_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per crawl run: fetches by status class, URLs first seen in it, and its settings."""
    return RP.run_summary(_fr(spark, d), _t(spark, d, "crawl_runs"))


def politeness_audit(spark: SparkSession, d: str, delay_ms: int = 800) -> DataFrame:
    """Per run and host: how often consecutive fetches came closer than the politeness pause."""
    return RP.politeness_audit(_fr(spark, d), delay_ms)


def run_url_diff(spark: SparkSession, d: str, run_a: int = 5, run_b: int = 6) -> DataFrame:
    """URLs fetched in one run but not the other, and status changes between two runs."""
    return RP.run_url_diff(_fr(spark, d), run_a, run_b)


# ---------------------------------------------------------------- text and terms

def page_text(spark: SparkSession, d: str) -> DataFrame:
    """Visible text of each current page (text nodes outside script and style)."""
    return TX.page_text(spark, _fr(spark, d))


def page_tokens(spark: SparkSession, d: str) -> DataFrame:
    """Lower-cased tokens of each current page's text, with their positions."""
    return TX.page_tokens(spark, _fr(spark, d))


def index_terms(spark: SparkSession, d: str) -> DataFrame:
    """Tokens worth indexing (3+ UTF-8 bytes, at least one letter), keeping token positions."""
    return TX.index_terms(spark, _fr(spark, d))


def term_frequencies(spark: SparkSession, d: str) -> DataFrame:
    """How often each indexed term occurs on each current page."""
    return TX.term_frequencies(spark, _fr(spark, d))


def term_maps(spark: SparkSession, d: str) -> DataFrame:
    """One term-to-count map per current page; empty for pages without terms."""
    return TX.term_maps(spark, _fr(spark, d))


def top_terms_per_page(spark: SparkSession, d: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent terms of each current page, ties broken by term."""
    return TX.top_terms_per_page(spark, _fr(spark, d), k)


def page_text_stats(spark: SparkSession, d: str) -> DataFrame:
    """Per current page: body bytes, text length, tokens, terms, distinct terms, empty flag."""
    return TX.page_text_stats(spark, _fr(spark, d))


def term_counts_by_run(spark: SparkSession, d: str) -> DataFrame:
    """Per run and term: pages using it and its total count over that run's good fetches."""
    return TX.term_counts_by_run(spark, _fr(spark, d))


def write_terms(spark: SparkSession, d: str, path: str | None = None) -> DataFrame:
    """Write term counts as the next version at ``path`` and return the rows read back."""
    path = path or new_output(spark, "write_terms")
    versioned.write_version(TX.term_frequencies(spark, _fr(spark, d)), path)
    return versioned.read_latest(spark, path)


def inverted_index(spark: SparkSession, d: str, path: str | None = None) -> DataFrame:
    """Write the index as sharded postings arrays at ``path``; return it read back in long form.

    The term counts are written first: the index reads them twice (document
    frequencies and postings), and a written table is read twice where a plan
    would parse every page twice.
    """
    out = path or new_output(spark, "inverted_index")
    versioned.write_version(TX.term_frequencies(spark, _fr(spark, d)), f"{out}/terms")
    tf = versioned.read_latest(spark, f"{out}/terms")
    versioned.write_version(IX.inverted_index_rows(tf), f"{out}/postings")
    return IX.postings_long(versioned.read_latest(spark, f"{out}/postings"))


def document_frequency(spark: SparkSession, d: str) -> DataFrame:
    """Per term: pages using it, total count, and idf over all current pages."""
    fetches = _fr(spark, d)
    n_pages = PG.current_pages(fetches, ["fetched_at", "fetch_id"]).count()
    return IX.document_frequency(TX.term_frequencies(spark, fetches), n_pages)


def corpus_top_terms(spark: SparkSession, d: str, k: int = 20) -> DataFrame:
    """The ``k`` most used terms per host, with the number of the host's pages using each."""
    fetches = _fr(spark, d)
    tf = TX.count_terms(
        TX.parse_pages(spark, PG.current_pages(fetches, ["host", "body", "fetched_at", "fetch_id"])).select(
            "url", "host", F.col("parsed.text").alias("text")
        ),
        ["url", "host"],
    )
    return IX.corpus_top_terms(tf, k)


def term_search(spark: SparkSession, d: str, words: list[str] | None = None, k: int = 10, index: str | None = None) -> DataFrame:
    """Search the current pages; without words, searches the two terms on the most pages.

    With ``index``, a folder that ``inverted_index`` wrote, the answer comes from there: only files with the terms are read.
    """
    if index is not None:
        tf = IX.postings_long(versioned.read_latest(spark, f"{index}/postings"))
    elif words is not None:
        tf = TX.term_frequencies(spark, _fr(spark, d))
    else:
        # The term counts feed two jobs here (picking the words, then the search); write them once.
        tf = write_terms(spark, d, new_output(spark, "term_search"))
    if words is None:
        top = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).orderBy(F.col("df").desc(), "term").limit(2)
        words = [r["term"] for r in top.collect()]
    return IX.term_search(spark, tf, words, k)


def search_pages(
    spark: SparkSession, d: str, queries: tuple[str, ...] = ("more privacy", "Lanterncove docs"), k: int = 10, index: str | None = None
) -> DataFrame:
    """The ``k`` most relevant URLs for each query, by the words on pages and in the links to them.

    The search index is built once at ``index``; later calls with that folder answer from it and parse no page.
    """
    path = index or new_output(spark, "search_pages")
    if versioned.latest_path(spark, f"{path}/index") is None:
        fetches = _fr(spark, d)
        pages = TX.parse_pages(spark, PG.current_pages(fetches, ["body", "fetched_at", "fetch_id"]))
        terms = TX.count_terms(pages.select("url", F.col("parsed.text").alias("text")), ["url"])
        versioned.write_version(SR.weights(terms, LK.anchor_terms(spark, fetches)), f"{path}/weights")
        versioned.write_version(SR.search_index(versioned.read_latest(spark, f"{path}/weights")), f"{path}/index")
    return SR.search(spark, versioned.read_latest(spark, f"{path}/index"), list(queries), k)


def update_index(spark: SparkSession, d: str, run_id: int = 5, path: str | None = None) -> DataFrame:
    """What one run changes in the term index; the index at ``path`` gets the changes as its next version.

    A missing index is first built from the runs before. The stored index says which run it has come to: runs left out
    since then are applied first, and applying a run again leaves the index as it is.
    """
    fetches, path = _fr(spark, d), path or new_output(spark, "update_index")
    index, changes = f"{path}/index", f"{path}/changes"
    if versioned.latest_path(spark, index) is None:
        before = TX.term_frequencies(spark, fetches.filter(F.col("run_id") < run_id))
        versioned.write_version(before.withColumn("upto_run", F.lit(run_id - 1).cast("long")), index)
    reached = versioned.read_latest(spark, index).agg(F.max("upto_run")).first()[0] or 0
    between = fetches.select("run_id").filter(F.col("run_id").between(reached + 1, run_id - 1)).distinct()
    for run in [*sorted(r["run_id"] for r in between.collect()), run_id]:
        versioned.write_version(IX.index_changes(spark, fetches, run), changes)
        changed = versioned.read_latest(spark, changes)
        if run > reached:
            stored = versioned.read_latest(spark, index)
            versioned.write_version(IX.apply_changes(stored, changed).withColumn("upto_run", F.lit(run).cast("long")), index)
    return changed


# ---------------------------------------------------------------- links

def anchor_terms(spark: SparkSession, d: str, path: str | None = None) -> DataFrame:
    """Write the index of link targets by the words of their links (as the next version at ``path``); return it."""
    out = path or new_output(spark, "anchor_terms")
    versioned.write_version(LK.anchor_terms(spark, _fr(spark, d)), out)
    return versioned.read_latest(spark, out)


def page_hrefs(spark: SparkSession, d: str) -> DataFrame:
    """Every href of every anchor of the current pages, in document order."""
    return LK.page_hrefs(spark, _fr(spark, d))


def same_host_links(spark: SparkSession, d: str) -> DataFrame:
    """Hrefs that parse and point to no host or exactly the page's host."""
    return LK.same_host_links(spark, _fr(spark, d))


def resolve_links(spark: SparkSession, d: str) -> DataFrame:
    """Same-host hrefs resolved against their page URL."""
    return LK.resolve_links(spark, _fr(spark, d))


def web_links(spark: SparkSession, d: str) -> DataFrame:
    """Resolved same-host links with an http or https scheme and a host."""
    return LK.web_links(spark, _fr(spark, d))


def canonical_links(spark: SparkSession, d: str, path: str | None = None) -> DataFrame:
    """Write the canonical link table (as the next version at ``path``) and return it read back."""
    out = path or new_output(spark, "canonical_links")
    versioned.write_version(LK.canonical_links(spark, _fr(spark, d)), out)
    return versioned.read_latest(spark, out)


def outlink_counts(spark: SparkSession, d: str) -> DataFrame:
    """Canonical links per current page, zero included, and their distinct targets."""
    return LK.outlink_counts(spark, _fr(spark, d))


def inlink_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per link target: anchors, distinct source pages, and whether it was ever fetched."""
    return LK.inlink_counts(spark, _fr(spark, d))


def open_links(spark: SparkSession, d: str) -> DataFrame:
    """The cross-host link graph: every web link with its fragment dropped."""
    return LK.open_links(spark, _fr(spark, d))


def host_link_matrix(spark: SparkSession, d: str) -> DataFrame:
    """Anchor and page counts between source and target hosts."""
    return LK.host_link_matrix(spark, _fr(spark, d))


def canonical_collisions(spark: SparkSession, d: str) -> DataFrame:
    """Canonical URLs that distinct raw link targets collapse into."""
    return LK.canonical_collisions(spark, _fr(spark, d))


def dead_links(spark: SparkSession, d: str) -> DataFrame:
    """Links whose target's latest fetch failed, per source page and target."""
    return LK.dead_links(spark, _fr(spark, d))


def link_rot_by_run(spark: SparkSession, d: str) -> DataFrame:
    """Per run: links on its pages whose targets were fine, failed or never fetched in that run."""
    return LK.link_rot_by_run(spark, _fr(spark, d))


def orphan_pages(spark: SparkSession, d: str) -> DataFrame:
    """Current pages that no other current page links to."""
    return LK.orphan_pages(spark, _fr(spark, d))


def distinct_links(spark: SparkSession, d: str) -> DataFrame:
    """Each canonical link target once, with its key."""
    return LK.distinct_links(spark, _fr(spark, d))


def dedup_content(spark: SparkSession, d: str) -> DataFrame:
    """Current pages grouped by body digest, each with the smallest URL sharing it."""
    return FR.dedup_content(FR.content_keys(_fr(spark, d)))


def _chains(spark: SparkSession, d: str, out: str) -> DataFrame:
    chains = RD.redirect_chains(spark, _t(spark, d, "redirects"), _fr(spark, d), f"{out}/rounds")
    versioned.write_version(chains, f"{out}/chains")
    return versioned.read_latest(spark, f"{out}/chains")


def redirect_chains(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Where each redirecting URL ends; a report per host and the link table with final URLs are written beside it."""
    out = out or new_output(spark, "redirect_chains")
    chains = _chains(spark, d, out)
    versioned.write_version(RD.redirect_report(chains), f"{out}/hosts")
    versioned.write_version(RD.replace_targets(LK.canonical_links(spark, _fr(spark, d)), chains), f"{out}/links")
    return chains


def page_rank(spark: SparkSession, d: str) -> DataFrame:
    """Rank of every current page by the links between pages, redirects followed."""
    out = new_output(spark, "page_rank")
    fetches = _fr(spark, d)
    versioned.write_version(LK.canonical_links(spark, fetches).select("src_url", "dst_url").distinct(), f"{out}/links")
    links = RD.follow_links(versioned.read_latest(spark, f"{out}/links"), _chains(spark, d, out))
    return RK.page_rank(fetches.filter(PG.good_page()).select("url").distinct(), links, f"{out}/ranks")


# ---------------------------------------------------------------- seen set and frontier

def unseen_urls(spark: SparkSession, d: str) -> DataFrame:
    """Discovered URLs whose key is not in the seen set."""
    return SN.unseen_urls(_t(spark, d, "link_feed"), _t(spark, d, "seen_urls"))


def approx_unseen_urls(spark: SparkSession, d: str, capacity: int = 10_000_000, fp_rate: float = 0.001) -> DataFrame:
    """unseen_urls against a fixed-size Bloom filter of the seen keys (never admits a seen URL)."""
    return SN.approx_unseen_urls(_t(spark, d, "link_feed"), _t(spark, d, "seen_urls"), capacity, fp_rate)


def mark_seen(spark: SparkSession, d: str, path: str | None = None) -> DataFrame:
    """Write the new seen set as the next version at ``path`` (visible once complete) and return it."""
    out = path or new_output(spark, "seen")
    versioned.write_version(SN.mark_seen(_t(spark, d, "seen_urls"), _t(spark, d, "link_feed")), out)
    return versioned.read_latest(spark, out)


def duplicate_count(spark: SparkSession, d: str) -> DataFrame:
    """Link occurrences, new distinct URLs, and the occurrences skipped as already seen."""
    return SN.duplicate_count(_t(spark, d, "link_feed"), _t(spark, d, "seen_urls"))


def duplicate_sample(spark: SparkSession, d: str, head: int = 100, every: int = 5000) -> DataFrame:
    """Audit sample of skipped duplicate links: the first ``head`` and every ``every``-th."""
    return SN.duplicate_sample(_t(spark, d, "link_feed"), _t(spark, d, "seen_urls"), head, every)


def seen_growth_by_run(spark: SparkSession, d: str) -> DataFrame:
    """Keys each run first added to the seen set, and the running total."""
    return SN.seen_growth_by_run(_t(spark, d, "seen_urls"))


def cap_frontier(spark: SparkSession, d: str, run_id: int = 6) -> DataFrame:
    """Discovered URLs in key order, the first frontier_cap of the run admitted, the rest flagged."""
    run = FR.run_settings(_t(spark, d, "crawl_runs"), run_id)
    return FR.cap_frontier(_t(spark, d, "link_feed"), run["frontier_cap"])


def filter_urls(spark: SparkSession, d: str, run_id: int = 2) -> DataFrame:
    """Discovered URLs inside a run's literal include and exclude patterns."""
    run = FR.run_settings(_t(spark, d, "crawl_runs"), run_id)
    return FR.filter_urls(_t(spark, d, "link_feed"), run["include_pattern"], run["exclude_pattern"])


def robots_filter(spark: SparkSession, d: str) -> DataFrame:
    """Robots decision per captured URL: longest matching prefix decides, allow wins ties."""
    return FR.robots_filter(_fr(spark, d), _t(spark, d, "robots_rules"))


def robots_blocked_report(spark: SparkSession, d: str) -> DataFrame:
    """Per host: captured URLs, those the robots rules disallow, and whether it has rules."""
    return RP.robots_blocked_report(_fr(spark, d), _t(spark, d, "robots_rules"))


def fetch_schedule(spark: SparkSession, d: str, delay_ms: int = 800) -> DataFrame:
    """A polite fetch plan: per host, URLs in key order, one slot every ``delay_ms``."""
    return FR.fetch_schedule(_t(spark, d, "link_feed"), delay_ms)


def seed_frontier(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """The starting frontier; invalid seeds also go to a table at ``out``/quarantine with their reason."""
    seeds = FR.seed_frontier_with_reasons(_t(spark, d, "start_urls"))
    out = out or new_output(spark, "seed_frontier")
    seeds.filter(~F.col("valid")).select("url", "reason").write.parquet(f"{out}/quarantine")
    return seeds.select("url", "url_key", "depth", "valid")


def lookup_pages(spark: SparkSession, d: str) -> DataFrame:
    """Each seed answered from its latest capture; a URL never captured is an error row."""
    return FR.lookup_pages(_t(spark, d, "start_urls"), _fr(spark, d))


def next_frontier(spark: SparkSession, d: str, depth: int = 1, out: str | None = None) -> DataFrame:
    """One crawl round from pages fetched at ``depth``; the new keys join the seen set."""
    fetches = _fr(spark, d)
    seen = _t(spark, d, "seen_urls")
    pages = PG.current_pages(fetches, ["depth", "fetched_at", "fetch_id"]).filter(F.col("depth") == depth)
    # Only the fetches of these pages' URLs are parsed.
    links = LK.canonical_links(spark, fetches.join(pages.select("url"), "url", "left_semi"))
    grouped = links.groupBy("dst_key").agg(
        F.first("dst_url").alias("url"), F.count_distinct("src_url").alias("n_sources")
    )
    new = grouped.join(SN.seen_keys(seen).withColumnRenamed("url_key", "dst_key"), "dst_key", "left_anti").select(
        "url", F.col("dst_key").alias("url_key"), F.lit(depth + 1).alias("depth"), "n_sources"
    )
    out = out or new_output(spark, "next_frontier")
    versioned.write_version(new, f"{out}/frontier")
    frontier = versioned.read_latest(spark, f"{out}/frontier")
    versioned.write_version(
        SN.seen_keys(seen).unionByName(frontier.select("url_key")).distinct(), f"{out}/seen"
    )
    return frontier


def fetch_pages(spark: SparkSession, d: str) -> DataFrame:
    """Plan and run polite fetches of the seed frontier through the offline transport.

    This environment has no network, so the transport answers from the
    captured fetch results; a live deployment passes an HTTP transport.
    """
    from crawlspan.sources import fetch as FE

    fetches = _fr(spark, d)
    transport = FE.CapturedTransport.from_fetches(spark, fetches)
    frontier = _t(spark, d, "start_urls").select("url").filter(F.col("url").isNotNull()).distinct()
    # The captured transport contacts no host, so it needs no politeness pause.
    responses = FE.fetch_pages(spark, frontier, transport, delay_ms=0)
    # Written once and read back: every later action reads the stored responses
    # instead of fetching again.
    out = new_output(spark, "fetch_pages")
    versioned.write_version(responses, out)
    return versioned.read_latest(spark, out, FE.RESPONSES)


# ---------------------------------------------------------------- archive

def archive_write(spark: SparkSession, d: str, path: str | None = None) -> DataFrame:
    """Archive the current good pages as the next version of the table at ``path`` (one commit)."""
    table = path or new_output(spark, "archive")
    AR.archive_write(spark, _fr(spark, d), table)
    return AR.read_archive(spark, table)


def archive_scan(spark: SparkSession, d: str) -> DataFrame:
    """Every archive row with its original bytes restored; undecodable entries flagged."""
    return AR.archive_scan(spark, _t(spark, d, "page_archive"))


def archive_sorted(spark: SparkSession, d: str) -> DataFrame:
    """The archive in key order, as an export reads it."""
    return AR.archive_sorted(_t(spark, d, "page_archive"))


def number_pages(spark: SparkSession, d: str) -> DataFrame:
    """A gap-free position from 0 for every archived key, in key order."""
    return AR.number_pages(_t(spark, d, "page_archive"))


def archive_head(spark: SparkSession, d: str, n: int = 100) -> DataFrame:
    """The latest entries of the ``n`` smallest archive keys."""
    return AR.archive_head(_t(spark, d, "page_archive"), n)


def archive_compact(spark: SparkSession, d: str, path: str | None = None) -> DataFrame:
    """Write the latest entry per key as the next version at ``path``; readers switch once it commits."""
    table = path or new_output(spark, "archive_compact")
    versioned.write_version(AR.archive_compact(_t(spark, d, "page_archive")), table)
    return AR.read_archive(spark, table)


def archive_upsert(spark: SparkSession, d: str, run_id: int = 8, path: str | None = None) -> DataFrame:
    """Merge one run's good pages into the archive table at ``path`` as its next version.

    Without ``path``, the given page_archive is first copied to a new table.
    The previous version stays readable until the merged one commits.
    """
    table = path or new_output(spark, "archive_upsert")
    if versioned.latest_path(spark, table) is None:
        versioned.write_version(_t(spark, d, "page_archive"), table)
    AR.upsert_to(spark, table, _fr(spark, d), run_id)
    return AR.read_archive(spark, table)


def archive_integrity(spark: SparkSession, d: str) -> DataFrame:
    """Per archive row: key matches its URL, body decodes, and whether it is the latest."""
    return AR.archive_integrity(spark, _t(spark, d, "page_archive"))


def export_archive(spark: SparkSession, d: str, folder: str | None = None) -> DataFrame:
    """Export page_N.html files and a manifest under ``folder``; return the manifest."""
    return AR.export_archive(spark, _t(spark, d, "page_archive"), folder or new_output(spark, "export"))


def reindex_archive(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Term counts rebuilt from the archive; the count of undecodable entries is logged and written to ``out``/report."""
    entries, bad = AR.reindex_entries(spark, _t(spark, d, "page_archive"))
    n_bad = bad.count()
    out = out or new_output(spark, "reindex_archive")
    spark.createDataFrame([(n_bad,)], "undecodable bigint").write.parquet(f"{out}/report")
    log.info("reindex_archive: %d archive entries could not be decoded", n_bad)
    return TX.term_frequencies_of_bodies(spark, entries, "url_key")


def repair_archive(spark: SparkSession, d: str, path: str | None = None) -> DataFrame:
    """Write the repaired archive as the next version at ``path``/archive and list what stays incomplete."""
    out = path or new_output(spark, "repair_archive")
    names = ("page_archive", "fetch_results", "link_feed", "seen_urls", "start_urls", "redirects")
    urls = RR.known_urls([_t(spark, d, name) for name in names])
    versioned.write_version(RR.repaired_entries(spark, _t(spark, d, "page_archive"), _fr(spark, d), urls), f"{out}/archive")
    repaired = versioned.read_latest(spark, f"{out}/archive")
    lacking = repaired.select("url_key", F.col("url").isNull().alias("no_url"), F.col("source").isNull().alias("no_content"))
    versioned.write_version(lacking.where("no_url or no_content"), f"{out}/incomplete")
    return repaired


def browsable_export(spark: SparkSession, d: str, folder: str | None = None) -> DataFrame:
    """Write the repaired archive's pages as files under ``folder``, linked with each other, and return them."""
    out = new_output(spark, "browsable_export")
    pages = BR.browsable_pages(spark, repair_archive(spark, d, f"{out}/repair"), _chains(spark, d, out))
    versioned.write_version(pages, f"{out}/pages")
    pages = versioned.read_latest(spark, f"{out}/pages")
    AR.write_pages(pages, folder or f"{out}/files")
    return pages


# ---------------------------------------------------------------- crawl

def _crawl_site_rows(spark: SparkSession, d: str, max_depth: int | None = None, state_dir: str | None = None) -> DataFrame:
    fetches = _fr(spark, d)
    reached = CR.crawl(spark, _t(spark, d, "start_urls"), fetches, state_dir=state_dir, max_depth=max_depth)
    return CR.crawl_result(reached, fetches)


def crawl_site(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Crawl from the start list; writes seed quarantine, round state, archive, terms and failures.

    Call it again with the same ``out`` folder after a stop: the crawl goes on from its last complete
    round, and the other outputs are written anew.

    The current pages are selected and parsed once into a staged table; the
    link graph, the archive and the term counts of the tried pages all come
    from it.
    """
    fetches = _fr(spark, d)
    out = out or new_output(spark, "crawl_site")
    seeds = FR.seed_frontier_with_reasons(_t(spark, d, "start_urls"))
    seeds.filter(~F.col("valid")).select("url", "reason").write.mode("overwrite").parquet(f"{out}/invalid_seeds")
    pages = TX.parse_pages(spark, PG.current_pages(fetches, ["run_id", "body", "fetched_at", "fetch_id"]))
    versioned.write_version(pages.select("url", "run_id", "fetched_at", "fetch_id", "body", "parsed"), f"{out}/pages")
    staged = versioned.read_latest(spark, f"{out}/pages")
    links = LK.links_of_pages(spark, staged.select("url", F.col("parsed.hrefs").alias("hrefs")))
    reached = CR.crawl(spark, _t(spark, d, "start_urls"), fetches, state_dir=f"{out}/state", links=links)
    result = CR.crawl_result(reached, fetches)
    versioned.write_version(result, f"{out}/result")
    result = versioned.read_latest(spark, f"{out}/result")
    tried = result.select("url")
    # A URL whose latest capture failed is a failure, whatever older pages it has.
    latest = PG.captures(fetches, ["status", "error"]).filter(PG.is_good()).select("url", "fetch_id")
    tried_pages = staged.join(tried, "url", "left_semi").join(latest, ["url", "fetch_id"], "left_semi")
    entries = AR.entries_of_pages(spark, tried_pages.select("url", "run_id", "fetched_at", "body"))
    versioned.write_version(entries, f"{out}/archive")
    texts = tried_pages.select("url", F.col("parsed.text").alias("text"))
    terms = TX.count_terms(texts, ["url"]).select(PG.url_key().alias("url_key"), "term", "freq")
    versioned.write_version(terms, f"{out}/terms")
    cap = PG.captures(fetches.join(tried, "url", "left_semi"), ["run_id", "status", "error", "fetched_at", "fetch_id"])
    cap.filter(~PG.is_good()).select("url", "fetch_id", "run_id", PG.failure_reason().alias("reason")).write.mode("overwrite").parquet(
        f"{out}/failures"
    )
    return result


def fetching_crawl(spark: SparkSession, d: str, out: str | None = None, transport=None, rounds: int | None = None, run_id: int = 0, **fetching) -> DataFrame:
    """Crawl from the start list by fetching, redirects followed; writes archive, term counts and failures.

    Without a ``transport`` the captured fetches answer, and no pause is needed. Over HTTP, pass an HttpTransport and,
    if wanted, ``delay_ms``, ``timeout_s`` and ``user_agent``. Call it again with the same ``out`` after a stop.
    Archive entries carry ``run_id``.
    """
    from crawlspan.sources import fetch as FE

    out = out or new_output(spark, "fetching_crawl")
    if transport is None:
        # Stored once: every round looks up its URLs here.
        if versioned.latest_path(spark, f"{out}/captures") is None:
            versioned.write_version(FE.CapturedTransport.from_fetches(spark, _fr(spark, d)).captured, f"{out}/captures")
        if versioned.latest_path(spark, f"{out}/chains") is None:
            chains = RD.redirect_chains(spark, _t(spark, d, "redirects"), _fr(spark, d), new_output(spark, "redirect_rounds"))
            versioned.write_version(chains, f"{out}/chains")
        transport = FE.CapturedTransport(*(versioned.read_latest(spark, f"{out}/{name}") for name in ("captures", "chains")))
        fetching = {"delay_ms": 0} | fetching
    tried = FC.fetching_crawl(spark, _t(spark, d, "start_urls"), transport, f"{out}/crawl", rounds, **fetching)
    pages = tried.filter(PG.good_page())
    entries = AR.entries_of_pages(spark, pages.select("url", F.lit(run_id).cast("long").alias("run_id"), "fetched_at", "body"))
    versioned.write_version(entries, f"{out}/archive")
    terms = TX.count_terms(pages.select("url", F.col("parsed.text").alias("text")), ["url"])
    versioned.write_version(terms.select(PG.url_key().alias("url_key"), "term", "freq"), f"{out}/terms")
    failures = tried.filter(~PG.is_good() | F.col("body").isNull())
    versioned.write_version(failures.select("url", PG.failure_reason().alias("reason")), f"{out}/failures")
    return tried.select("url", PG.url_key().alias("url_key"), "depth", "final_url", "status")


def crawl_to_depth(spark: SparkSession, d: str, run_id: int = 1, out: str | None = None) -> DataFrame:
    """The crawl from the start list, cut off at the run's depth limit; with the same ``out``, it goes on after a stop."""
    run = FR.run_settings(_t(spark, d, "crawl_runs"), run_id)
    return _crawl_site_rows(spark, d, max_depth=run["max_depth"], state_dir=out or new_output(spark, "crawl_to_depth"))


def scoped_crawl(spark: SparkSession, d: str, run_id: int = 4, out: str | None = None) -> DataFrame:
    """A crawl under one run's depth limit, URL patterns and robots rules, with each URL's outcome.

    With the same ``out``, it goes on after a stop.
    """
    run = FR.run_settings(_t(spark, d, "crawl_runs"), run_id)
    fetches = _fr(spark, d)
    scope = CR.Scope(run["include_pattern"], run["exclude_pattern"], _t(spark, d, "robots_rules"))
    out = out or new_output(spark, "scoped_crawl")
    reached = CR.crawl(spark, _t(spark, d, "start_urls"), fetches, state_dir=out, max_depth=run["max_depth"], scope=scope)
    return CR.crawl_result(reached, fetches, with_outcome=True)


def backlog_crawl(
    spark: SparkSession, d: str, run_id: int = 6, capacity: int | str | None = "of the run", out: str | None = None, rounds: int | None = None
) -> DataFrame:
    """The crawl from the start list with at most ``capacity`` URLs tried in a round (by default the run's frontier limit; None: no limit).

    The rest wait for later rounds. How many each round tried and put off is written to ``report`` below ``out``. With the same
    ``out`` the crawl goes on after a stop, or after so many ``rounds``.
    """
    run, fetches = FR.run_settings(_t(spark, d, "crawl_runs"), run_id), _fr(spark, d)
    capacity = run["frontier_cap"] if capacity == "of the run" else capacity
    out = out or new_output(spark, "backlog_crawl")
    tried = BL.backlog_crawl(spark, _t(spark, d, "start_urls"), fetches, f"{out}/state", capacity, rounds)
    versioned.write_version(BL.round_report(spark, f"{out}/state"), f"{out}/report")
    captures = PG.captures(fetches, ["status"]).select("url", "status")
    return tried.join(captures, "url", "left").select("url", "url_key", "depth", "status", "round", "put_off")


def resume_crawl(spark: SparkSession, d: str, stop_after_round: int = 1) -> DataFrame:
    """Stop a crawl after a round, then resume it from its written state."""
    fetches = _fr(spark, d)
    seeds = _t(spark, d, "start_urls")
    state = new_output(spark, "resume_crawl")
    CR.crawl(spark, seeds, fetches, state_dir=state, stop_after_round=stop_after_round)
    reached = CR.crawl(spark, seeds, fetches, state_dir=state)
    return CR.crawl_result(reached, fetches)


def crawl_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Per host: captured URLs, those the crawl reaches, the good ones, and the greatest depth."""
    return RP.crawl_coverage(_crawl_site_rows(spark, d), _fr(spark, d))


def depth_audit(spark: SparkSession, d: str) -> DataFrame:
    """Recorded fetch depth against the crawl's least depth for every reached, captured URL."""
    return RP.depth_audit(_crawl_site_rows(spark, d), _fr(spark, d))


def crawl_depth_profile(spark: SparkSession, d: str) -> DataFrame:
    """Per crawl depth: URLs tried, fetched fine, failed, and without a capture."""
    return RP.crawl_depth_profile(_crawl_site_rows(spark, d))


# ---------------------------------------------------------------- batch and streaming page jobs

def index_pages(spark: SparkSession, d: str, archive: str | None = None, out: str | None = None) -> DataFrame:
    """Batch page job: term counts, canonical links, archive and failures of the current pages.

    Current pages are selected and parsed once and staged as a committed table;
    terms, links and archive entries are derived from it (each reads only the
    columns it needs). With ``archive``, the pages are upserted into that
    archive table as its next version; otherwise a new archive is written.
    The other tables go below ``out``.
    """
    fetches = _fr(spark, d)
    out = out or new_output(spark, "index_pages")
    pages = TX.parse_pages(spark, PG.current_pages(fetches, ["run_id", "body", "fetched_at", "fetch_id"]))
    staged = pages.select("url", "run_id", "fetched_at", "body", "parsed")
    versioned.write_version(staged, f"{out}/pages")
    staged = versioned.read_latest(spark, f"{out}/pages")
    texts = staged.select("url", F.col("parsed.text").alias("text"))
    terms = TX.count_terms(texts, ["url"]).select(PG.url_key().alias("url_key"), "term", "freq")
    versioned.write_version(terms, f"{out}/terms")
    hrefs = staged.select("url", F.col("parsed.hrefs").alias("hrefs"))
    versioned.write_version(LK.links_of_pages(spark, hrefs), f"{out}/links")
    entries = AR.entries_of_pages(spark, staged.select("url", "run_id", "fetched_at", "body"))
    if archive is not None and versioned.latest_path(spark, archive) is not None:
        versioned.write_version(AR.merge_entries(AR.read_archive(spark, archive), entries), archive)
    else:
        versioned.write_version(entries, archive or f"{out}/archive")
    versioned.write_version(PG.fetch_failures(fetches), f"{out}/failures")
    return versioned.read_latest(spark, f"{out}/terms")


def stream_new_urls(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Streaming: each link target emitted once, the first time it appears."""
    out = out or new_output(spark, "stream_new_urls")
    return SL.stream_new_urls(spark, d, "link_feed.parquet", f"{out}/urls", f"{out}/checkpoint")


def stream_duplicate_count(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Streaming: running counts of links, distinct targets and repeats."""
    out = out or new_output(spark, "stream_duplicate_count")
    return SL.stream_duplicate_count(spark, d, "link_feed.parquet", f"{out}/counts", f"{out}/checkpoint")


def stream_mark_seen(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Streaming: the seen set kept current from the link stream, each key added once."""
    out = out or new_output(spark, "stream_mark_seen")
    return SL.stream_mark_seen(
        spark, d, "link_feed.parquet", _t(spark, d, "seen_urls"), f"{out}/added", f"{out}/checkpoint"
    )


def stream_frontier(spark: SparkSession, d: str, run_id: int = 4, out: str | None = None) -> DataFrame:
    """Streaming: new, unseen, in-scope, robots-allowed URLs admitted to the frontier once.

    Admitted keys join the seen set, which is kept as a versioned table ``seen`` in ``out``; a later call with the
    same folder starts from it.
    """
    run = FR.run_settings(_t(spark, d, "crawl_runs"), run_id)
    out = out or new_output(spark, "stream_frontier")
    start = SN.seen_keys(_t(spark, d, "seen_urls"))
    seen = versioned.read_latest(spark, f"{out}/seen") or start
    frontier = SL.stream_frontier(
        spark, d, "link_feed.parquet", seen, _t(spark, d, "robots_rules"),
        run["include_pattern"], run["exclude_pattern"], f"{out}/frontier", f"{out}/checkpoint",
    )
    versioned.write_version(start.unionByName(frontier.select("url_key")).distinct(), f"{out}/seen")
    return frontier


def stream_failure_counts(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Streaming: failed fetches per host and reason, each fetch counted once."""
    out = out or new_output(spark, "stream_failure_counts")
    return SF.stream_failure_counts(spark, d, "fetch_results.parquet", f"{out}/counts", f"{out}/checkpoint")


def stream_fetch_wait(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Streaming: how long each discovered URL waits for its first fetch, and which still wait."""
    out = out or new_output(spark, "stream_fetch_wait")
    return SL.stream_fetch_wait(spark, d, "link_feed.parquet", "fetch_results.parquet", f"{out}/waits", f"{out}/checkpoint")


def stream_ingest_pages(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Streaming page job: archive, term counts and links of arriving pages."""
    out = out or new_output(spark, "stream_ingest_pages")
    return SF.stream_ingest_pages(spark, d, "fetch_results.parquet", f"{out}/outputs", f"{out}/checkpoint")
