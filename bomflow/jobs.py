"""Runnable jobs over a folder of extract tables.

Each function takes ``(spark, folder)``, reads the Parquet tables it needs from
``folder`` (``bom_extract``, ``extract_lines``, ``parts_history``), runs one
library operation over the whole tables and returns the result as a lazy
DataFrame.  Jobs that publish write below a fresh folder inside the session's
shared checkpoint folder and return what they read back.  Run parameters use
the fixed defaults below.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomflow.operators import assemblies, configurations, extraction, graph, hierarchy, history, learning, quality, sketches, text_analysis
from bomflow.operators.relational import join_by_position, add_row_index
from bomflow.plans import parts as parts_plan
from bomflow.plans import reports
from bomflow.plans.backfill import backfilled_history
from bomflow.plans.corrections import publish_worklist
from bomflow.plans.load import LoadTargets, load_extract_lines
from bomflow.plans.perimeter import perimeter
from bomflow.plans.versions import write_versions
from bomflow.schemas import EXTRACT_COLUMNS, PARTS_COLUMNS, PARTS_SCHEMA, PATH, PERIMETER_SCHEMA
from bomflow.session import fresh_work_dir, write_marker
from bomflow.sinks import catalog, files, index
from bomflow.sinks.publish import PARTS_SINKS, PartsTargets, PerimeterTargets, publish_parts, publish_perimeter, run_progress
from bomflow.sources.delimited import parse_extract_lines, quarantined_lines
from bomflow.sources.tables import read_parquet_table, require_columns, scan_table

# Default run parameters.
RUN_TS = "2024-02-01 00:00:00"
SECOND_RUN_TS = "2024-03-14 00:00:00"
AS_OF = "2024-01-01 00:00:00"
MAX_AGE_DAYS = 90
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
CONFIGURATION = {"ENG": "E42", "MKT": "EU", "DRV": "LHD"}


def extract_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "bom_extract")


def lines_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "extract_lines")


def history_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "parts_history")


def nodes_of(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.extract_nodes(extract_table(spark, folder))


def csv_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 extract columns parsed from the raw delimited lines (quarantined lines excluded)."""
    return parse_extract_lines(lines_table(spark, folder)).select(*EXTRACT_COLUMNS)


# --- perimeter and extraction runs -------------------------------------------------------------


def perimeter_latest_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Latest extraction time of each (filter, family, body) scope, stamped with the run time."""
    return perimeter(extract_table(spark, folder), RUN_TS)


def extraction_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct extraction-time text with its normalised text and parsed UTC time."""
    return extraction.extraction_time_parse(extract_table(spark, folder))


def malformed_extraction_times(spark: SparkSession, folder: str) -> DataFrame:
    """Extraction-time texts that do not parse, with the reason and their row counts."""
    return extraction.malformed_extraction_times(extract_table(spark, folder))


def extract_distinct_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct extraction run as raw (filter, family, body, time text)."""
    return extraction.distinct_extractions(extract_table(spark, folder))


def extraction_history_per_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Per scope: rows, extractions, first and last extraction, unparsed rows."""
    return extraction.extraction_history_per_scope(extract_table(spark, folder))


def extraction_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct paths of each extraction run."""
    return extraction.extraction_row_counts(extract_table(spark, folder))


def extraction_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Longest interval between consecutive extractions of each scope."""
    return extraction.extraction_gaps(extract_table(spark, folder))


def extraction_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Paths added and removed between consecutive extractions of each scope."""
    return extraction.extraction_diff(extract_table(spark, folder))


def extract_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Product structure of every scope as of its last extraction at or before AS_OF."""
    return extraction.extract_as_of(extract_table(spark, folder), AS_OF)


def latest_extraction_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of each scope's latest extraction."""
    return extraction.latest_extraction_rows(extract_table(spark, folder))


def stale_perimeters(spark: SparkSession, folder: str) -> DataFrame:
    """Scopes not extracted within MAX_AGE_DAYS of the run time, or never parsed."""
    return extraction.stale_perimeters(perimeter(extract_table(spark, folder), RUN_TS), RUN_TS, MAX_AGE_DAYS)


def extraction_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Extraction runs whose row count departs sharply from the scope's usual volume."""
    return extraction.extraction_volume_anomalies(extract_table(spark, folder))


# --- data quality ---------------------------------------------------------------------------


def extract_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, empty strings, distinct values and longest value of every extract column."""
    return quality.extract_column_profile(extract_table(spark, folder))


def extract_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Whole extract rows that occur more than once, with their copy counts."""
    return quality.extract_exact_duplicates(extract_table(spark, folder))


def duplicate_path_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Paths whose repeated rows disagree."""
    return quality.duplicate_path_conflicts(extract_table(spark, folder))


def ref_id_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Part ids whose nodes carry different own codes."""
    return quality.ref_id_code_conflicts(nodes_of(spark, folder))


def discipline_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of discipline and parent-type values with its canonical form."""
    return quality.discipline_value_audit(extract_table(spark, folder))


# --- delimited files ---------------------------------------------------------------------------


def extract_csv_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Raw delimited lines parsed into the 24 extract columns by each file's header."""
    return parse_extract_lines(lines_table(spark, folder))


def csv_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Delimited lines whose field count differs from their file's header."""
    return quarantined_lines(lines_table(spark, folder))


# --- nodes, targets and inheritance ------------------------------------------------------------


def extract_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """One whole row per occurrence path: the node set."""
    return nodes_of(spark, folder)


def boundary_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes where a branch enters OCI/IND from another discipline."""
    return hierarchy.boundary_parts(nodes_of(spark, folder))


def classify_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Class tag of each target from discipline and external-reference length."""
    return hierarchy.classify_parts(hierarchy.boundary_parts(nodes_of(spark, folder)))


def node_code_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Every node's own code with its validity."""
    return hierarchy.node_code_validity(nodes_of(spark, folder))


def normalize_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every node's own code in published form."""
    return hierarchy.normalized_codes(nodes_of(spark, folder))


def config_banner_strip(spark: SparkSession, folder: str) -> DataFrame:
    """Both configuration texts of every node without the banner."""
    from bomflow.functions.text import strip_banner

    return nodes_of(spark, folder).select(
        PATH,
        strip_banner("refinst_e_inheritedconfig").alias("inheritedConfiguration"),
        strip_banner("refinst_e_localconfig").alias("localConfiguration"),
    )


def ancestor_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Each node path exploded into its ancestors with distance and lookup key."""
    return hierarchy.ancestor_segments(nodes_of(spark, folder))


def ancestor_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each ancestor key named in a path has a node, and on how many paths it appears."""
    return hierarchy.ancestor_presence(nodes_of(spark, folder))


def ref_code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One own code per part id, from its node with the smallest path."""
    return hierarchy.ref_code_lookup(nodes_of(spark, folder))


def nearest_coded_ancestor(spark: SparkSession, folder: str) -> DataFrame:
    """Inherited code of each target, stopping at a missing ancestor."""
    return parts_plan.nearest_coded_ancestor(extract_table(spark, folder), on_missing="stop")


def nearest_coded_ancestor_skip_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Inherited code of each target, climbing past missing ancestors."""
    return parts_plan.nearest_coded_ancestor(extract_table(spark, folder), on_missing="skip")


def nearest_coded_ancestor_all_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Inherited code of every node."""
    return parts_plan.nearest_coded_ancestor_all_nodes(extract_table(spark, folder))


def parts_inherited_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The published parts table for RUN_TS."""
    return parts_plan.parts_table(extract_table(spark, folder), RUN_TS)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage of the parts job."""
    return parts_plan.stage_row_counts(parts_plan.parts_stages(extract_table(spark, folder), RUN_TS, write_nodes=True))


def missing_ancestor_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ancestor ids of targets without any row, with targets affected and decided."""
    nodes = nodes_of(spark, folder)
    targets = hierarchy.boundary_parts(nodes)
    inherited = hierarchy.inherit_from_ancestor(targets, nodes)
    return reports.missing_ancestor_report(targets, nodes, inherited)


def orphan_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes whose parent path has no row of its own."""
    return hierarchy.orphan_occurrences(nodes_of(spark, folder))


def parent_type_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes whose recorded parent type differs from the parent row's discipline."""
    return hierarchy.parent_type_mismatch(nodes_of(spark, folder))


def subtree_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Number of nodes below each node."""
    return hierarchy.subtree_sizes(nodes_of(spark, folder))


def repeated_subassemblies(spark: SparkSession, folder: str) -> DataFrame:
    """Equal assemblies that are kept under different part ids."""
    return assemblies.repeated_assemblies(nodes_of(spark, folder))


def subtree_code_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The own codes that occur below each node, and how often."""
    return assemblies.codes_below(nodes_of(spark, folder))


def family_part_commonality(spark: SparkSession, folder: str) -> DataFrame:
    """Part ids that each pair of vehicle families shares."""
    return reports.family_part_commonality(extract_table(spark, folder))


def where_used(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and distinct top-level products of each part id."""
    return hierarchy.where_used(nodes_of(spark, folder))


def bom_quantity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity of each part id per top-level product."""
    return hierarchy.bom_quantity_rollup(nodes_of(spark, folder))


def tree_depth_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size, depth, targets and found codes of each product tree."""
    nodes = nodes_of(spark, folder)
    inherited = hierarchy.inherit_from_ancestor(hierarchy.boundary_parts(nodes), nodes)
    return reports.tree_depth_profile(nodes, inherited)


def approx_path_depth_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate depth quantiles of each product tree."""
    return reports.approx_path_depth_quantiles(nodes_of(spark, folder))


def code_coverage_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Inheritance outcome counts per architecture zone."""
    nodes = nodes_of(spark, folder)
    return reports.code_coverage_by_zone(hierarchy.inherit_from_ancestor(hierarchy.boundary_parts(nodes), nodes))


def gfe_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Published parts per inherited code and class tag."""
    return reports.gfe_class_distribution(parts_inherited_codes(spark, folder))


def discipline_zone_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Published parts per discipline and zone, with subtotals and a total."""
    return reports.discipline_zone_rollup(parts_inherited_codes(spark, folder))


def parts_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free index of all nodes in path order."""
    return add_row_index(nodes_of(spark, folder).select(PATH), [PATH])


def pair_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """The n-th node path paired with the n-th published history id, both sorted."""
    left = nodes_of(spark, folder).select(F.col(PATH).alias("left_path"))
    right = history_table(spark, folder).select(F.col("id").alias("right_id")).filter(F.col("right_id").isNotNull()).distinct()
    return join_by_position(left, right, ["left_path"], ["right_id"]).select("position", "left_path", "right_id")


# --- sketches, samples and models ----------------------------------------------------------------


def approx_distinct_refs_per_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct part ids per extraction scope."""
    return sketches.approx_distinct_refs_per_scope(extract_table(spark, folder))


def heavy_hitter_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Part ids that carry at least 1% of all extract rows."""
    return sketches.heavy_hitter_refs(extract_table(spark, folder))


def stratified_parts_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded review sample of the parts table, the same fraction from each class tag."""
    return sketches.stratified_sample(parts_inherited_codes(spark, folder), "id", SAMPLE_FRACTION, SAMPLE_SEED)


def predict_missing_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed own codes for nodes without a valid one."""
    return learning.predict_missing_codes(nodes_of(spark, folder))


def designation_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Part ids that share normalised English and French designations."""
    return text_analysis.designation_clusters(extract_table(spark, folder))


def config_expression_terms(spark: SparkSession, folder: str) -> DataFrame:
    """(key, value, operator) terms of every node's configuration texts."""
    return text_analysis.config_expression_terms(nodes_of(spark, folder))


def bom_for_configuration(spark: SparkSession, folder: str) -> DataFrame:
    """Which nodes belong to the vehicle that CONFIGURATION describes, which do not, and which it leaves open."""
    return configurations.configured_nodes(nodes_of(spark, folder), CONFIGURATION)


def unbuildable_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes whose configuration texts contradict themselves, so that no vehicle can contain them."""
    return configurations.unbuildable_nodes(nodes_of(spark, folder))


# --- the part-id graph ---------------------------------------------------------------------------
# It is made of the distinct paths alone, so the extract's rows are not reduced to whole nodes first.


def ref_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the part-id graph."""
    extract = extract_table(spark, folder)
    return graph.connected_components(graph.key_vertices(extract), graph.key_star_edges(extract))


def ref_graph_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Part ids that are their own ancestor, with their shortest cycle."""
    return graph.shortest_cycles(graph.key_edges(extract_table(spark, folder)))


def ref_graph_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Which part ids form one loop together."""
    return graph.key_loops(graph.key_edges(extract_table(spark, folder)))


def ancestor_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Every (ancestor id, descendant id) pair with its shortest distance."""
    return graph.transitive_closure(graph.key_edges(extract_table(spark, folder)))


# --- parts history -------------------------------------------------------------------------------


def parts_history_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each part's row from the latest run in which it was published."""
    return history.history_latest(history_table(spark, folder))


def parts_history_code_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a part's inherited code between its runs."""
    return history.history_code_changes(history_table(spark, folder))


def parts_history_scope_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Parts that changed code or class between runs, with the extraction scopes they gained, kept and lost."""
    return history.history_scope_drift(history_table(spark, folder), read_parquet_table(spark, folder, "parts_scopes"))


def parts_history_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of consecutive runs in which a part kept its code and class."""
    return history.history_validity_intervals(history_table(spark, folder))


def parts_history_repeated_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose batch was appended more than once."""
    return history.history_repeated_batches(history_table(spark, folder))


def parts_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """This run's parts compared with the latest published run."""
    return history.snapshot_diff(parts_inherited_codes(spark, folder), history.latest_run_rows(history_table(spark, folder)))


# --- publishing ----------------------------------------------------------------------------------


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def parts_targets(base: str) -> PartsTargets:
    return PartsTargets(
        snapshot=f"{base}/parts",
        history=f"{base}/parts_history",
        parts_table=_table_name("parts"),
        history_table=_table_name("parts_history"),
        index=f"{base}/parts_index",
        audit=f"{base}/parts_audit",
        progress=f"{base}/_progress",
    )


def perimeter_targets(base: str) -> PerimeterTargets:
    return PerimeterTargets(snapshot=f"{base}/perimeter", table=_table_name("perimeter"), index=f"{base}/perimeter_index")


def run_parts_job(spark: SparkSession, extract: DataFrame, targets: PartsTargets, run_ts: str, stop_after: str | None = None) -> DataFrame:
    """The whole parts job: build, audit and publish; returns the snapshot read back.

    A run that stopped before its last sink is resumed with the nodes it had written, unless the
    extract has changed since.
    """
    progress = run_progress(targets, run_ts)
    note = f"{progress}/nodes" if progress else None
    stages = parts_plan.parts_stages(extract, run_ts, write_nodes=True, nodes_note=note)
    done = publish_parts(spark, stages.parts, targets, run_ts, audit=parts_plan.stage_row_counts(stages), stop_after=stop_after)
    if note and set(done) == set(PARTS_SINKS):
        write_marker(spark, note)
    return spark.read.orc(targets.snapshot)


def run_perimeter_job(
    spark: SparkSession, extract: DataFrame, targets: PerimeterTargets, run_ts: str, stop_after: str | None = None
) -> DataFrame:
    """The whole perimeter job: build and publish; returns the snapshot read back."""
    publish_perimeter(spark, perimeter(extract, run_ts), targets, run_ts, stop_after)
    return spark.read.schema(PERIMETER_SCHEMA).orc(targets.snapshot)


def perimeter_publish_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Perimeter job from the extract table to one ORC file, a catalog table and an index."""
    base = fresh_work_dir(spark, "perimeter-publish")
    return run_perimeter_job(spark, extract_table(spark, folder), perimeter_targets(base), RUN_TS)


def perimeter_publish_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Perimeter job fed by the delimited extract files."""
    base = fresh_work_dir(spark, "perimeter-publish-csv")
    return run_perimeter_job(spark, csv_extract(spark, folder), perimeter_targets(base), RUN_TS)


def perimeter_publish_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every sink after a perimeter run that stopped behind its snapshot was resumed, over the sinks of an older run."""
    targets = perimeter_targets(fresh_work_dir(spark, "perimeter-restart"))
    extract = extract_table(spark, folder)
    run_perimeter_job(spark, extract, targets, AS_OF)
    run_perimeter_job(spark, extract, targets, RUN_TS, stop_after="snapshot")
    run_perimeter_job(spark, extract, targets, RUN_TS)
    return perimeter_sink_rows(spark, targets)


def perimeter_sink_rows(spark: SparkSession, targets: PerimeterTargets) -> DataFrame:
    """What each sink of the perimeter job holds, as the published rows and the sink's name."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PERIMETER_SCHEMA.fields)
    held = {
        "snapshot": spark.read.schema(PERIMETER_SCHEMA).orc(targets.snapshot),
        "table": spark.table(targets.table),
        "index": index.read_documents(spark, targets.index, schema),
    }
    rows = [df.select(F.lit(name).alias("sink"), *PERIMETER_SCHEMA.names) for name, df in held.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def refresh_dashboard(
    spark: SparkSession, table: str, perimeter_to: PerimeterTargets, parts_to: PartsTargets, run_ts: str
) -> DataFrame:
    """Publish the perimeter and the parts from the catalog table ``table``; returns the published parts per scope.

    The table is opened once, so both jobs read the same files.
    """
    extract = require_columns(scan_table(spark, table), EXTRACT_COLUMNS, table)
    scopes = run_perimeter_job(spark, extract, perimeter_to, run_ts)
    return reports.parts_per_scope(extract, run_parts_job(spark, extract, parts_to, run_ts), scopes)


def dashboard_refresh_from_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Both publishing jobs from one catalog table over the extract, and the published parts per scope."""
    base, table = fresh_work_dir(spark, "dashboard"), _table_name("bom_extract")
    spark.catalog.createTable(table, f"{folder.rstrip('/')}/bom_extract.parquet", "parquet")
    return refresh_dashboard(spark, table, perimeter_targets(base), parts_targets(base), RUN_TS)


def parts_publish_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Parts job from the extract table to snapshot, history, catalog tables, index and audit."""
    base = fresh_work_dir(spark, "parts-publish")
    return run_parts_job(spark, extract_table(spark, folder), parts_targets(base), RUN_TS)


def parts_publish_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parts job fed by the delimited extract files."""
    base = fresh_work_dir(spark, "parts-publish-csv")
    return run_parts_job(spark, csv_extract(spark, folder), parts_targets(base), RUN_TS)


def seed_history(spark: SparkSession, folder: str, path: str) -> None:
    """Copy the published history table to ``path`` as the ORC history the job appends to."""
    history_table(spark, folder).select(*PARTS_COLUMNS).write.mode("overwrite").orc(path)


def parts_history_append_once(spark: SparkSession, folder: str) -> DataFrame:
    """History after appending this run's parts batch, twice over: the second append adds nothing."""
    base = fresh_work_dir(spark, "history-append")
    path = f"{base}/parts_history"
    seed_history(spark, folder, path)
    batch = parts_plan.parts_table(extract_table(spark, folder), RUN_TS)
    files.append_history_once(spark, batch, path, RUN_TS)
    files.append_history_once(spark, batch, path, RUN_TS)
    return spark.read.orc(path)


def parts_publish_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per sink after a parts run stopped after its history append was resumed."""
    base = fresh_work_dir(spark, "parts-restart")
    targets = parts_targets(base)
    seed_history(spark, folder, targets.history)
    extract = extract_table(spark, folder)
    run_parts_job(spark, extract, targets, RUN_TS, stop_after="history")
    run_parts_job(spark, extract, targets, RUN_TS)
    return sink_row_counts(spark, targets, RUN_TS)


def sink_row_counts(spark: SparkSession, targets: PartsTargets, run_ts: str) -> DataFrame:
    """(sink, n_rows) of a published parts run."""
    from bomflow.functions.times import run_timestamp_str

    stamp = run_timestamp_str(run_ts)
    counts = [
        ("snapshot", spark.read.orc(targets.snapshot).count()),
        ("history_batch", spark.read.orc(targets.history).filter(F.col("processingDate") == stamp).count()),
        ("index", index.read_bulk(spark, targets.index).count()),
        ("parts_table", spark.table(targets.parts_table).count()),
        ("history_table", spark.table(targets.history_table).filter(F.col("processingDate") == stamp).count()),
    ]
    return spark.createDataFrame(counts, "sink string, n_rows bigint")


def index_bulk_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-index lines of the parts table, written to a fresh index folder and read back."""
    target = f"{fresh_work_dir(spark, 'parts-index')}/index"
    index.index_replace(parts_plan.parts_table(extract_table(spark, folder), RUN_TS), target)
    return index.read_bulk(spark, target)


def index_append_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Perimeter documents of two runs appended to one index, without ids, read back."""
    target = f"{fresh_work_dir(spark, 'perimeter-index')}/index"
    extract = extract_table(spark, folder)
    for run_ts in (RUN_TS, SECOND_RUN_TS):
        index.index_append(perimeter(extract, run_ts), target)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PERIMETER_SCHEMA.fields)
    return index.read_documents(spark, target, schema)


def output_table_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the three registered outputs after both publishing jobs ran."""
    base = fresh_work_dir(spark, "registration")
    ptargets, mtargets = parts_targets(base), perimeter_targets(base)
    extract = extract_table(spark, folder)
    run_perimeter_job(spark, extract, mtargets, RUN_TS)
    run_parts_job(spark, extract, ptargets, RUN_TS)
    roles = {"perimeter": mtargets.table, "parts": ptargets.parts_table, "parts_history": ptargets.history_table}
    return catalog.describe_columns(spark, roles)


def parts_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Current-parts table after merging this run's batch by id, in place of the target."""
    base, table = fresh_work_dir(spark, "upsert"), _table_name("current_parts")
    history.history_latest(history_table(spark, folder)).write.orc(f"{base}/first")
    catalog.register_table(spark, table, PARTS_SCHEMA, f"{base}/first")
    batch = parts_plan.parts_table(extract_table(spark, folder), RUN_TS)
    catalog.replace_rows(spark, table, history.upsert_by_id(spark.table(table), batch), base)
    return spark.table(table)


def parts_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The history as if today's parts job had run at every past run time, written apart from the existing one."""
    target = f"{fresh_work_dir(spark, 'backfill')}/parts_history"
    backfilled_history(extract_table(spark, folder), history_table(spark, folder)).write.orc(target)
    return spark.read.schema(PARTS_SCHEMA).orc(target)


def load_targets(spark: SparkSession, folder: str) -> LoadTargets:
    """Fresh targets for a load, over a catalog table that holds the extract."""
    base, table = fresh_work_dir(spark, "extract-load"), _table_name("bom_extract")
    spark.catalog.createTable(table, f"{folder.rstrip('/')}/bom_extract.parquet", "parquet")
    return LoadTargets(table, f"{base}/versions", f"{base}/bad_lines", f"{base}/bad_times")


def extract_load_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The extract table after the delimited files were loaded into it, run by run."""
    targets = load_targets(spark, folder)
    load_extract_lines(spark, lines_table(spark, folder), targets)
    return spark.table(targets.table)


def code_correction_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Part ids to mend first: those that leave published parts without a code or with a doubtful one."""
    base, table = fresh_work_dir(spark, "corrections"), _table_name("code_corrections")
    publish_worklist(spark, extract_table(spark, folder), f"{base}/worklist", table)
    return spark.table(table)


def extract_version_store(spark: SparkSession, folder: str) -> DataFrame:
    """The extract as row versions, from which the structure at any past time can be read."""
    base = fresh_work_dir(spark, "versions")
    write_versions(extract_table(spark, folder), f"{base}/versions", f"{base}/bad_times")
    return spark.read.orc(f"{base}/versions")
