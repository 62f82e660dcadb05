"""Reference SQL for the jobs in ``bomflow.jobs``, written for DuckDB.

Each statement states, independently of the Spark plans, what a job returns
when run over the same tables registered as views under their own names
(``bom_extract``, ``extract_lines``, ``parts_history``).  The tests run both
and compare.  Run parameters are the defaults of ``bomflow.jobs``.

DuckDB differs from Spark in a few ways the statements take care of: nulls
sort last unless told otherwise, ``arg_min`` skips null values, a two-digit
year is read as 19yy, and integer sums are HUGEINT.
"""

from __future__ import annotations

from bomflow.jobs import AS_OF, MAX_AGE_DAYS, RUN_TS, SECOND_RUN_TS
from bomflow.schemas import CONFIG_BANNER, EXTRACT_COLUMNS, NODE_COLUMNS, PARTS_SOURCES

SCOPE = "filter_name, family_name, body_name"


def _q(name: str) -> str:
    return '"' + name + '"'


def ts_expr(t: str) -> str:
    """Parsed extraction time of text column ``t``: ddMMyy?HHmmss, years 2000-2099, null when malformed."""
    return (
        f"CASE WHEN regexp_full_match({t}, '(?s)[0-9]{{6}}.[0-9]{{6}}') "
        f"AND CAST(substr({t}, 8, 2) AS INT) < 24 AND CAST(substr({t}, 10, 2) AS INT) < 60 "
        f"AND CAST(substr({t}, 12, 2) AS INT) < 60 "
        f"THEN TRY_CAST('20' || substr({t}, 5, 2) || '-' || substr({t}, 3, 2) || '-' || substr({t}, 1, 2) || ' ' "
        f"|| substr({t}, 8, 2) || ':' || substr({t}, 10, 2) || ':' || substr({t}, 12, 2) AS TIMESTAMP) END"
    )


def valid_expr(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, '[A-Za-z0-9]{{2}}'), false)"


def norm_expr(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN coalesce(nullif(ltrim({c}, '0'), ''), '0') ELSE {c} END"


def strip_expr(c: str) -> str:
    return f"regexp_replace({c}, '/+$', '')"


def class_expr(d: str = "ref_v_custodiscipline", e: str = "ref_e_ref_externe") -> str:
    return (
        f"CAST(CASE WHEN {d} = 'OCI' AND length({e}) < 10 THEN 0 WHEN {d} = 'OCI' AND length({e}) >= 10 THEN 1 "
        f"WHEN {d} = 'IND' THEN 2 ELSE 3 END AS INT)"
    )


def scope_eq(a: str, b: str, extra: tuple[str, ...] = ()) -> str:
    cols = ["filter_name", "family_name", "body_name", *extra]
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in NODE_COLUMNS[1:])
_NODE_COLS = ", ".join(NODE_COLUMNS)

# One row per non-null path: the least row by the other 20 columns, nulls first.
NODES = f"""nodes AS (
  SELECT {_NODE_COLS} FROM (
    SELECT {_NODE_COLS}, row_number() OVER (PARTITION BY physical_instance_path ORDER BY {_ORDER}) AS rn
    FROM bom_extract WHERE physical_instance_path IS NOT NULL) WHERE rn = 1)"""

TARGETS = """targets AS (
  SELECT * FROM nodes
  WHERE ref_v_custodiscipline IN ('OCI', 'IND') AND refinst_e_parenttype NOT IN ('OCI', 'IND')
    AND refinst_e_parenttype <> '' AND ref_id <> 'x')"""

LOOKUP = """lookup AS (
  SELECT ref_id, physical_instance_path AS source_path, ref_e_gfe FROM (
    SELECT ref_id, physical_instance_path, ref_e_gfe,
           row_number() OVER (PARTITION BY ref_id ORDER BY physical_instance_path) AS rn
    FROM nodes WHERE ref_id IS NOT NULL) WHERE rn = 1)"""


def segments_cte(name: str, source: str) -> str:
    """Ancestors of each distinct path of ``source``: distance 1 is the parent."""
    return f"""{name} AS (
  SELECT path AS physical_instance_path, CAST(n - i + 1 AS INT) AS distance, seg AS segment, substr(seg, 1, 10) AS ref_key
  FROM (
    SELECT path, unnest(anc) AS seg, unnest(generate_series(1, len(anc))) AS i, len(anc) AS n
    FROM (
      SELECT path, segs[1:len(segs) - 1] AS anc
      FROM (SELECT DISTINCT physical_instance_path AS path,
                   string_split({strip_expr('physical_instance_path')}, '/') AS segs FROM {source})
      WHERE len(segs) > 1)))"""


def inherit_cte(name: str, source: str, stop_at_missing: bool = True) -> str:
    """Per path of ``source``: value, distance and status of the nearest deciding ancestor."""
    deciding = "(matched AND is_valid) OR NOT matched" if stop_at_missing else "matched AND is_valid"
    return f"""{segments_cte(name + '_seg', source)},
{name}_marked AS (
  SELECT s.physical_instance_path AS p, s.distance AS d, l.ref_id IS NOT NULL AS matched,
         {valid_expr('l.ref_e_gfe')} AS is_valid, l.ref_e_gfe AS code
  FROM {name}_seg s LEFT JOIN lookup l ON l.ref_id = s.ref_key),
{name}_first AS (
  SELECT p, d, CASE WHEN matched THEN 'found' ELSE 'missing' END AS status,
         CASE WHEN matched THEN {norm_expr('code')} ELSE '0' END AS value,
         row_number() OVER (PARTITION BY p ORDER BY d) AS rn
  FROM {name}_marked WHERE {deciding}),
{name} AS (
  SELECT t.physical_instance_path, coalesce(f.value, '0') AS value, CAST(f.d AS INT) AS distance,
         coalesce(f.status, 'none') AS status
  FROM {source} t LEFT JOIN {name}_first f ON f.p = t.physical_instance_path AND f.rn = 1)"""


def _parts_select(run_ts: str) -> str:
    cols = []
    for name, source in PARTS_SOURCES:
        if source in ("refinst_e_inheritedconfig", "refinst_e_localconfig"):
            cols.append(f"replace(t.{source}, '{CONFIG_BANNER}', '') AS {_q(name)}")
        elif source is not None:
            cols.append(f"t.{source} AS {_q(name)}")
    cols.append(f"i.value AS {_q('GFE')}")
    cols.append(f"CAST({class_expr('t.ref_v_custodiscipline', 't.ref_e_ref_externe')} AS VARCHAR) AS {_q('ociInd')}")
    cols.append(f"'{run_ts}' AS {_q('processingDate')}")
    return ", ".join(cols)


def parts_cte(run_ts: str = RUN_TS, name: str = "parts") -> str:
    return f"""{inherit_cte('inh', 'targets')},
{name} AS (
  SELECT {_parts_select(run_ts)} FROM targets t JOIN inh i USING (physical_instance_path))"""


BASE = f"WITH {NODES},\n{TARGETS},\n{LOOKUP}"

PERIMETER = f"""perimeter AS (
  SELECT filter_name AS {_q('filterName')}, family_name AS {_q('familyName')}, body_name AS {_q('bodyName')},
         max(ts) AS {_q('timestampExtraction')}, TIMESTAMP '{RUN_TS}' AS {_q('processingTime')}
  FROM (SELECT {SCOPE}, {ts_expr('timestamp_extraction')} AS ts FROM bom_extract)
  GROUP BY filter_name, family_name, body_name)"""

PARSED = f"parsed AS (SELECT *, {ts_expr('timestamp_extraction')} AS ts FROM bom_extract)"

HISTORY_LATEST = """history_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY TRY_CAST("processingDate" AS TIMESTAMP) DESC) AS rn
    FROM (SELECT DISTINCT * FROM parts_history)) WHERE rn = 1)"""

_EXTRACT = ", ".join(EXTRACT_COLUMNS)
_PARTS_COLS = ", ".join(_q(n) for n, _ in PARTS_SOURCES)


def _as_of_rows(bound: str | None) -> str:
    cond = f"AND ts <= TIMESTAMP '{bound}'" if bound else ""
    return f"""WITH {PARSED},
chosen AS (SELECT {SCOPE}, max(ts) AS mts FROM parsed WHERE ts IS NOT NULL {cond} GROUP BY {SCOPE})
SELECT {', '.join('p.' + c for c in EXTRACT_COLUMNS)} FROM parsed p JOIN chosen c
  ON {scope_eq('p', 'c')} AND p.ts = c.mts"""


def _profile() -> str:
    parts = [
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM bom_extract" for c in EXTRACT_COLUMNS
    ]
    return f"""SELECT column_name, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
  count(*) FILTER (WHERE value = '') AS n_empty, count(DISTINCT value) AS n_distinct,
  CAST(max(length(value)) AS INT) AS max_length
FROM ({' UNION ALL '.join(parts)}) GROUP BY column_name"""


def _snapshot_diff() -> str:
    compared = [n for n, _ in PARTS_SOURCES if n not in ("id", "processingDate")]
    flags = ", ".join(f"CASE WHEN c.{_q(n)} IS DISTINCT FROM p.{_q(n)} THEN '{n}' END" for n in compared)
    return f"""{BASE},
{parts_cte()},
runs AS (SELECT max(TRY_CAST("processingDate" AS TIMESTAMP)) AS last_ts FROM parts_history),
prev AS (SELECT DISTINCT h.* FROM parts_history h, runs WHERE TRY_CAST(h."processingDate" AS TIMESTAMP) = runs.last_ts),
joined AS (
  SELECT coalesce(c.id, p.id) AS id, c.id IS NOT NULL AS in_cur, p.id IS NOT NULL AS in_prev,
         list_filter([{flags}], lambda x: x IS NOT NULL) AS diffs
  FROM parts c FULL OUTER JOIN prev p ON c.id = p.id)
SELECT id,
  CASE WHEN in_cur AND NOT in_prev THEN 'added' WHEN in_prev AND NOT in_cur THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN in_cur AND in_prev THEN diffs ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM joined WHERE NOT (in_cur AND in_prev) OR len(diffs) > 0"""


def all_queries() -> dict[str, str]:
    """Reference SQL per job name, for the jobs whose result is fully determined."""
    q: dict[str, str] = {}
    q["extract_nodes"] = f"{BASE}\nSELECT * FROM nodes"
    q["boundary_parts"] = f"{BASE}\nSELECT * FROM targets"
    q["classify_parts"] = (
        f"{BASE}\nSELECT physical_instance_path, ref_v_custodiscipline, ref_e_ref_externe, {class_expr()} AS \"ociInd\" FROM targets"
    )
    q["node_code_validity"] = f"{BASE}\nSELECT physical_instance_path, ref_id, ref_e_gfe, {valid_expr('ref_e_gfe')} AS is_valid FROM nodes"
    q["normalize_codes"] = f"{BASE}\nSELECT physical_instance_path, ref_e_gfe, {norm_expr('ref_e_gfe')} AS code_normalized FROM nodes"
    q["config_banner_strip"] = (
        f"{BASE}\nSELECT physical_instance_path, replace(refinst_e_inheritedconfig, '{CONFIG_BANNER}', '') AS \"inheritedConfiguration\", "
        f"replace(refinst_e_localconfig, '{CONFIG_BANNER}', '') AS \"localConfiguration\" FROM nodes"
    )
    t = "timestamp_extraction"
    q["extraction_time_parse"] = f"""SELECT {t},
  CASE WHEN length({t}) >= 11 THEN substr({t}, 3, 2) || '/' || substr({t}, 1, 2) || '/20' || substr({t}, 5, 2) || ' '
    || substr({t}, 8, 2) || ':' || substr({t}, 10, 2) || ':' || substr({t}, 12) END AS normalized_text,
  {ts_expr(t)} AS extraction_ts
FROM (SELECT DISTINCT {t} FROM bom_extract WHERE {t} IS NOT NULL)"""
    q["malformed_extraction_times"] = f"""SELECT {t}, reason, n_rows FROM (
  SELECT {t}, count(*) AS n_rows,
    CASE WHEN {t} IS NULL THEN 'null' WHEN length({t}) <> 13 THEN 'length'
         WHEN NOT regexp_full_match({t}, '(?s)[0-9]{{6}}.[0-9]{{6}}') THEN 'non_digit'
         WHEN {ts_expr(t)} IS NULL THEN 'impossible' END AS reason
  FROM bom_extract GROUP BY {t}) WHERE reason IS NOT NULL"""
    q["extract_distinct_extractions"] = f"SELECT DISTINCT {SCOPE}, {t} FROM bom_extract"
    q["perimeter_latest_extraction"] = f"WITH {PERIMETER}\nSELECT * FROM perimeter"
    q["perimeter_publish_from_table"] = q["perimeter_latest_extraction"]
    q["perimeter_streaming_latest"] = (
        f"WITH {PERIMETER}\nSELECT \"filterName\", \"familyName\", \"bodyName\", \"timestampExtraction\" FROM perimeter"
    )
    q["index_append_documents"] = (
        f"WITH {PERIMETER}\nSELECT * FROM perimeter UNION ALL "
        f"SELECT \"filterName\", \"familyName\", \"bodyName\", \"timestampExtraction\", TIMESTAMP '{SECOND_RUN_TS}' FROM perimeter"
    )
    q["extraction_history_per_scope"] = f"""WITH {PARSED}
SELECT {SCOPE}, count(*) AS n_rows, count(DISTINCT ts) AS n_extractions, min(ts) AS first_extraction,
  max(ts) AS last_extraction, count(*) FILTER (WHERE ts IS NULL) AS n_unparsed
FROM parsed GROUP BY {SCOPE}"""
    q["extraction_row_counts"] = f"""WITH {PARSED}
SELECT {SCOPE}, ts AS extraction_ts, count(*) AS n_rows, count(DISTINCT physical_instance_path) AS n_paths
FROM parsed GROUP BY {SCOPE}, ts"""
    q["extraction_gaps"] = f"""WITH {PARSED},
st AS (SELECT DISTINCT {SCOPE}, ts FROM parsed WHERE ts IS NOT NULL),
g AS (SELECT {SCOPE}, lag(ts) OVER (PARTITION BY {SCOPE} ORDER BY ts) AS prev, ts FROM st),
best AS (SELECT * FROM (
  SELECT {SCOPE}, date_diff('second', prev, ts) AS gap, prev, ts,
         row_number() OVER (PARTITION BY {SCOPE} ORDER BY date_diff('second', prev, ts) DESC, prev) AS rn
  FROM g WHERE prev IS NOT NULL) WHERE rn = 1),
scopes AS (SELECT DISTINCT {SCOPE} FROM bom_extract)
SELECT s.filter_name, s.family_name, s.body_name, CAST(b.gap AS BIGINT) AS max_gap_seconds,
  b.prev AS gap_start, b.ts AS gap_end
FROM scopes s LEFT JOIN best b ON {scope_eq('s', 'b')}"""
    q["extraction_diff"] = f"""WITH {PARSED},
p AS (SELECT DISTINCT {SCOPE}, ts, physical_instance_path FROM parsed WHERE ts IS NOT NULL AND physical_instance_path IS NOT NULL),
t AS (SELECT DISTINCT {SCOPE}, ts FROM p),
l AS (SELECT {SCOPE}, ts, lag(ts) OVER (PARTITION BY {SCOPE} ORDER BY ts) AS prev FROM t)
SELECT l.filter_name, l.family_name, l.body_name, l.ts AS extraction_ts, c.physical_instance_path, 'added' AS change
FROM l JOIN p c ON {scope_eq('l', 'c')} AND c.ts = l.ts
WHERE l.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM p o WHERE {scope_eq('o', 'l')} AND o.ts = l.prev AND o.physical_instance_path = c.physical_instance_path)
UNION ALL
SELECT l.filter_name, l.family_name, l.body_name, l.ts, o.physical_instance_path, 'removed'
FROM l JOIN p o ON {scope_eq('l', 'o')} AND o.ts = l.prev
WHERE l.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM p c WHERE {scope_eq('c', 'l')} AND c.ts = l.ts AND c.physical_instance_path = o.physical_instance_path)"""
    q["extract_as_of"] = _as_of_rows(AS_OF)
    q["latest_extraction_rows"] = _as_of_rows(None)
    q["stale_perimeters"] = f"""WITH {PERIMETER}
SELECT "filterName", "familyName", "bodyName", "timestampExtraction",
  CAST(floor(date_diff('second', "timestampExtraction", TIMESTAMP '{RUN_TS}') / 86400) AS BIGINT) AS age_days
FROM perimeter
WHERE "timestampExtraction" IS NULL
   OR date_diff('second', "timestampExtraction", TIMESTAMP '{RUN_TS}') > {MAX_AGE_DAYS} * 86400"""
    q["extract_column_profile"] = _profile()
    q["extract_exact_duplicates"] = (
        f"SELECT {_EXTRACT}, count(*) AS n_copies FROM bom_extract GROUP BY ALL HAVING count(*) >= 2"
    )
    q["duplicate_path_conflicts"] = f"""SELECT physical_instance_path, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_variants
FROM (SELECT {_NODE_COLS}, count(*) AS n FROM bom_extract WHERE physical_instance_path IS NOT NULL GROUP BY ALL)
GROUP BY physical_instance_path HAVING count(*) >= 2"""
    q["ref_id_code_conflicts"] = f"""{BASE},
per AS (SELECT ref_id, ref_e_gfe, count(*) AS n FROM nodes WHERE ref_id IS NOT NULL GROUP BY ALL),
agg AS (SELECT ref_id, CAST(sum(n) AS BIGINT) AS n_nodes, count(*) AS n_codes,
          list_sort(list(ref_e_gfe) FILTER (WHERE ref_e_gfe IS NOT NULL)) AS codes
        FROM per GROUP BY ref_id HAVING count(*) >= 2)
SELECT agg.ref_id, n_nodes, n_codes, codes, l.ref_e_gfe AS chosen_code FROM agg LEFT JOIN lookup l USING (ref_id)"""
    q["discipline_value_audit"] = """SELECT column_name, value, n_rows,
  CASE WHEN upper(trim(value)) <> '' THEN upper(trim(value)) END AS canonical,
  coalesce(value = CASE WHEN upper(trim(value)) <> '' THEN upper(trim(value)) END, false) AS is_exact
FROM (
  SELECT 'ref_v_custodiscipline' AS column_name, ref_v_custodiscipline AS value, count(*) AS n_rows FROM bom_extract GROUP BY 2
  UNION ALL
  SELECT 'refinst_e_parenttype', refinst_e_parenttype, count(*) FROM bom_extract GROUP BY 2)"""
    q["ref_code_lookup"] = f"{BASE}\nSELECT * FROM lookup"
    q["ancestor_segments"] = f"{BASE},\n{segments_cte('seg', 'nodes')}\nSELECT * FROM seg"
    q["ancestor_presence"] = f"""{BASE},
{segments_cte('seg', 'nodes')}
SELECT ref_key, EXISTS (SELECT 1 FROM nodes n WHERE n.ref_id = seg.ref_key) AS has_node,
  count(DISTINCT physical_instance_path) AS n_paths
FROM seg GROUP BY ref_key"""
    q["nearest_coded_ancestor"] = f"{BASE},\n{inherit_cte('inh', 'targets')}\nSELECT * FROM inh"
    q["nearest_coded_ancestor_skip_missing"] = f"{BASE},\n{inherit_cte('inh', 'targets', False)}\nSELECT * FROM inh"
    q["nearest_coded_ancestor_all_nodes"] = f"{BASE},\n{inherit_cte('inh', 'nodes')}\nSELECT * FROM inh"
    q["missing_ancestor_report"] = f"""{BASE},
{segments_cte('seg', 'targets')},
{inherit_cte('inh', 'targets')},
miss AS (SELECT * FROM seg WHERE NOT EXISTS (SELECT 1 FROM nodes n WHERE n.ref_id = seg.ref_key)),
affected AS (SELECT ref_key, count(DISTINCT physical_instance_path) AS n_targets FROM miss GROUP BY ref_key),
decided AS (SELECT s.ref_key, count(*) AS n_decided FROM inh i JOIN seg s
            ON s.physical_instance_path = i.physical_instance_path AND s.distance = i.distance
            WHERE i.status = 'missing' GROUP BY s.ref_key)
SELECT a.ref_key, a.n_targets, CAST(coalesce(d.n_decided, 0) AS BIGINT) AS n_decided FROM affected a LEFT JOIN decided d USING (ref_key)"""
    q["code_correction_worklist"] = f"""{BASE},
{segments_cte('seg', 'targets')},
{inherit_cte('inh', 'targets')},
doubtful AS (SELECT ref_id FROM nodes WHERE ref_id IS NOT NULL GROUP BY ref_id
             HAVING count(DISTINCT ref_e_gfe) + CAST(bool_or(ref_e_gfe IS NULL) AS INT) >= 2),
c AS (SELECT s.ref_key, i.physical_instance_path AS p,
        CASE WHEN s.distance IS DISTINCT FROM i.distance THEN 'uncoded' WHEN i.status = 'found' THEN 'conflict' ELSE 'missing' END AS kind
      FROM inh i JOIN seg s USING (physical_instance_path)
      WHERE i.status = 'none' OR (i.status = 'missing' AND s.distance <= i.distance)
        OR (i.status = 'found' AND s.distance = i.distance AND s.ref_key IN (SELECT ref_id FROM doubtful)))
SELECT ref_key, kind, count(DISTINCT p) AS n_parts, min(p) AS example_path FROM c GROUP BY ref_key, kind"""
    parent = (
        f"CASE WHEN strpos(s, '/') > 0 THEN left(s, length(s) - length(string_split(s, '/')[-1]) - 1) END"
    )
    q["orphan_occurrences"] = f"""{BASE},
n AS (SELECT physical_instance_path AS p, {strip_expr('physical_instance_path')} AS s, refinst_e_parenttype FROM nodes),
c AS (SELECT p, {parent} AS parent FROM n)
SELECT p AS physical_instance_path, parent AS parent_path FROM c
WHERE parent IS NOT NULL AND NOT EXISTS (SELECT 1 FROM n n2 WHERE n2.s = c.parent)"""
    q["parent_type_mismatch"] = f"""{BASE},
n AS (SELECT physical_instance_path AS p, {strip_expr('physical_instance_path')} AS s, refinst_e_parenttype,
             ref_v_custodiscipline FROM nodes),
c AS (SELECT p, {parent} AS parent, refinst_e_parenttype FROM n),
par AS (SELECT s, ref_v_custodiscipline AS d FROM (
          SELECT s, ref_v_custodiscipline, row_number() OVER (PARTITION BY s ORDER BY p) AS rn FROM n) WHERE rn = 1)
SELECT c.p AS physical_instance_path, c.parent AS parent_path, c.refinst_e_parenttype, par.d AS parent_discipline
FROM c JOIN par ON par.s = c.parent WHERE c.refinst_e_parenttype IS DISTINCT FROM par.d"""
    q["subtree_sizes"] = f"""{BASE},
n AS (SELECT physical_instance_path AS p FROM nodes WHERE physical_instance_path <> ''),
pre AS (SELECT p, unnest(generate_series(2, length(p))) AS i FROM n),
pf AS (SELECT left(p, CAST(i AS INT) - 1) AS anc FROM pre WHERE substr(p, CAST(i AS INT), 1) = '/'),
cnt AS (SELECT anc, count(*) AS c FROM pf GROUP BY anc)
SELECT n.p AS physical_instance_path, CAST(coalesce(cnt.c, 0) AS BIGINT) AS n_descendants FROM n LEFT JOIN cnt ON cnt.anc = n.p"""
    root = "substr(split_part(physical_instance_path, '/', 1), 1, 10)"
    q["where_used"] = f"""{BASE}
SELECT ref_id, count(*) AS n_occurrences, count(DISTINCT {root}) AS n_roots
FROM nodes WHERE ref_id IS NOT NULL AND ref_id <> 'x' GROUP BY ref_id"""
    q["bom_quantity_rollup"] = f"""{BASE}
SELECT {root} AS root_key, ref_id, count(*) AS quantity
FROM nodes WHERE ref_id IS NOT NULL AND ref_id <> 'x' GROUP BY ALL"""
    q["tree_depth_profile"] = f"""{BASE},
{inherit_cte('inh', 'targets')}
SELECT {root.replace('physical_instance_path', 'n.physical_instance_path')} AS root_key, count(*) AS n_nodes,
  CAST(max(len(string_split({strip_expr('n.physical_instance_path')}, '/'))) AS INT) AS max_depth,
  count(i.physical_instance_path) AS n_targets, count(*) FILTER (WHERE i.status = 'found') AS n_found
FROM nodes n LEFT JOIN inh i USING (physical_instance_path) GROUP BY 1"""
    q["code_coverage_by_zone"] = f"""{BASE},
{inherit_cte('inh', 'targets')}
SELECT refinst_e_arch_zone, count(*) AS n_targets, count(*) FILTER (WHERE status = 'found') AS n_found,
  count(*) FILTER (WHERE status = 'missing') AS n_missing, count(*) FILTER (WHERE status = 'none') AS n_none,
  CAST(count(*) FILTER (WHERE status = 'found') AS DOUBLE) / count(*) AS found_share
FROM targets JOIN inh USING (physical_instance_path) GROUP BY refinst_e_arch_zone"""
    parts_with = f"{BASE},\n{parts_cte()}"
    q["parts_inherited_codes"] = f"{parts_with}\nSELECT * FROM parts"
    for alias in ("parts_publish_from_table", "parts_incremental_refresh"):
        q[alias] = q["parts_inherited_codes"]
    q["perimeter_publish_restart"] = f"""WITH {PERIMETER}
SELECT sink, perimeter.* FROM perimeter CROSS JOIN (VALUES ('snapshot'), ('table'), ('index')) s(sink)"""
    same = " AND ".join(f'p."{a}" IS NOT DISTINCT FROM h.{b}' for a, b in zip(("filterName", "familyName", "bodyName"), SCOPE.split(", "), strict=True))
    q["dashboard_refresh_from_catalog"] = f"""{parts_with},
{PERIMETER},
held AS (SELECT {SCOPE}, id, "GFE" AS code, max({ts_expr('timestamp_extraction')}) AS t
         FROM bom_extract JOIN parts ON id = physical_instance_path GROUP BY ALL)
SELECT p.*, count(h.id) AS n_parts, count(*) FILTER (WHERE h.code <> '0') AS n_coded,
  count(*) FILTER (WHERE h.t = p."timestampExtraction") AS n_current
FROM perimeter p LEFT JOIN held h ON {same} GROUP BY ALL"""
    q["gfe_class_distribution"] = f'{parts_with}\nSELECT "GFE", "ociInd", count(*) AS n_parts FROM parts GROUP BY ALL'
    q["discipline_zone_rollup"] = f"""{parts_with}
SELECT CASE GROUPING("refVCustodiscipline", "architectureZone") WHEN 0 THEN 'detail' WHEN 1 THEN 'discipline' ELSE 'total' END AS level,
  "refVCustodiscipline", "architectureZone", count(*) AS n_parts, count(*) FILTER (WHERE "GFE" <> '0') AS n_coded
FROM parts GROUP BY ROLLUP ("refVCustodiscipline", "architectureZone")"""
    q["stage_row_counts"] = f"""{parts_with}
SELECT 'input' AS stage, (SELECT count(*) FROM bom_extract) AS n_rows
UNION ALL SELECT 'null_paths', (SELECT count(*) FROM bom_extract WHERE physical_instance_path IS NULL)
UNION ALL SELECT 'nodes', (SELECT count(*) FROM nodes)
UNION ALL SELECT 'targets', (SELECT count(*) FROM targets)
UNION ALL SELECT 'lookup_keys', (SELECT count(*) FROM lookup)
UNION ALL SELECT 'output', (SELECT count(*) FROM parts)"""
    q["parts_row_index"] = f"""{BASE}
SELECT physical_instance_path, row_number() OVER (ORDER BY physical_instance_path) - 1 AS row_index FROM nodes"""
    q["pair_by_position"] = f"""{BASE},
l AS (SELECT physical_instance_path AS left_path, row_number() OVER (ORDER BY physical_instance_path) - 1 AS position FROM nodes),
r AS (SELECT id AS right_id, row_number() OVER (ORDER BY id) - 1 AS position FROM (SELECT DISTINCT id FROM parts_history WHERE id IS NOT NULL))
SELECT position, left_path, right_id FROM l JOIN r USING (position)"""
    q["parts_history_latest"] = f"WITH {HISTORY_LATEST}\nSELECT {_PARTS_COLS} FROM history_latest"
    q["parts_history_stream_latest"] = q["parts_history_latest"]
    q["parts_history_code_changes"] = """WITH r AS (SELECT DISTINCT id, "processingDate", "GFE", TRY_CAST("processingDate" AS TIMESTAMP) AS ts FROM parts_history),
l AS (SELECT *, lag("GFE") OVER (PARTITION BY id ORDER BY ts, "processingDate") AS prev,
             row_number() OVER (PARTITION BY id ORDER BY ts, "processingDate") AS rn FROM r)
SELECT id, "processingDate", prev AS "previous_GFE", "GFE" FROM l WHERE rn > 1 AND "GFE" IS DISTINCT FROM prev"""
    q["parts_history_scope_drift"] = """WITH r AS (SELECT DISTINCT id, "processingDate" AS d, "GFE" AS g, "ociInd" AS o, TRY_CAST("processingDate" AS TIMESTAMP) AS ts FROM parts_history),
l AS (SELECT *, lag(d) OVER w AS pd, lag(g) OVER w AS pg, lag(o) OVER w AS po FROM r WINDOW w AS (PARTITION BY id ORDER BY ts, d)),
c AS (SELECT * FROM l WHERE pd IS NOT NULL AND (g IS DISTINCT FROM pg OR o IS DISTINCT FROM po)),
s AS (SELECT DISTINCT id, "processingDate" AS d, filter_name, family_name, body_name FROM parts_scopes),
b AS (SELECT c.id, c.d, filter_name, family_name, body_name, 1 AS later, 0 AS earlier FROM c JOIN s ON s.id = c.id AND s.d = c.d
      UNION ALL SELECT c.id, c.d, filter_name, family_name, body_name, 0, 1 FROM c JOIN s ON s.id = c.id AND s.d = c.pd),
m AS (SELECT id, d, filter_name, family_name, body_name, max(later) AS later, max(earlier) AS earlier FROM b GROUP BY ALL)
SELECT c.d AS "processingDate", c.id, c.pg AS "previous_GFE", c.g AS "GFE", c.po AS "previous_ociInd", c.o AS "ociInd", filter_name, family_name, body_name,
  CASE WHEN m.id IS NULL THEN 'unknown' WHEN later + earlier = 2 THEN 'kept' WHEN later = 1 THEN 'gained' ELSE 'lost' END AS scope_change
FROM c LEFT JOIN m ON m.id = c.id AND m.d = c.d"""
    q["parts_history_validity_intervals"] = """WITH runs AS (
  SELECT ts, row_number() OVER (ORDER BY ts) AS r, lead(ts) OVER (ORDER BY ts) AS nxt
  FROM (SELECT DISTINCT TRY_CAST("processingDate" AS TIMESTAMP) AS ts FROM parts_history) WHERE ts IS NOT NULL),
p AS (SELECT DISTINCT id, "GFE", "ociInd", TRY_CAST("processingDate" AS TIMESTAMP) AS ts FROM parts_history),
n AS (SELECT p.*, runs.r FROM p JOIN runs USING (ts)),
i AS (SELECT *, r - row_number() OVER (PARTITION BY id, "GFE", "ociInd" ORDER BY r) AS island FROM n),
s AS (SELECT id, "GFE", "ociInd", min(ts) AS valid_from, max(r) AS last_r FROM i GROUP BY id, "GFE", "ociInd", island)
SELECT s.id, s."GFE", s."ociInd", s.valid_from, runs.nxt AS valid_to FROM s JOIN runs ON runs.r = s.last_r"""
    q["parts_history_repeated_batches"] = """SELECT "processingDate", CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct,
  CAST(sum(n) AS DOUBLE) / count(*) AS copies, sum(n) > count(*) AS repeated
FROM (SELECT *, count(*) AS n FROM parts_history GROUP BY ALL) GROUP BY "processingDate\""""
    q["parts_snapshot_diff"] = _snapshot_diff()
    q["parts_upsert_merge"] = f"""{parts_with},
{HISTORY_LATEST}
SELECT {_PARTS_COLS} FROM parts
UNION ALL SELECT {_PARTS_COLS} FROM history_latest h WHERE NOT EXISTS (SELECT 1 FROM parts p WHERE p.id = h.id)"""
    q["parts_history_append_once"] = f"""{parts_with}
SELECT {_PARTS_COLS} FROM parts_history
UNION ALL SELECT {_PARTS_COLS} FROM parts
WHERE NOT EXISTS (SELECT 1 FROM parts_history WHERE TRY_CAST("processingDate" AS TIMESTAMP) = TIMESTAMP '{RUN_TS}')"""
    q["parts_publish_restart"] = f"""{parts_with}
SELECT sink, (SELECT count(*) FROM parts) AS n_rows
FROM (VALUES ('snapshot'), ('history_batch'), ('index'), ('parts_table'), ('history_table')) AS v(sink)"""
    content = [c for c in EXTRACT_COLUMNS if c != "timestamp_extraction"]
    q["extract_version_store"] = f"""WITH {PARSED},
runs AS (SELECT {SCOPE}, ts, row_number() OVER w AS r, lead(ts) OVER w AS next
         FROM (SELECT DISTINCT {SCOPE}, ts FROM parsed WHERE ts IS NOT NULL) WINDOW w AS (PARTITION BY {SCOPE} ORDER BY ts)),
seen AS (SELECT DISTINCT {', '.join('p.' + c for c in content)}, p.ts, r, next FROM parsed p JOIN runs ON {scope_eq('p', 'runs')} AND p.ts = runs.ts),
parts AS (SELECT *, r - row_number() OVER (PARTITION BY {', '.join(content)} ORDER BY r) AS stretch FROM seen)
SELECT {', '.join(content)}, min(ts) AS valid_from, list(next ORDER BY r DESC)[1] AS valid_to
FROM parts GROUP BY {', '.join(content)}, stretch"""
    q["family_part_commonality"] = """WITH used AS (SELECT DISTINCT family_name AS f, ref_id AS r FROM bom_extract
  WHERE family_name <> '' AND ref_id <> 'x'),
sizes AS (SELECT f, count(*) AS n FROM used GROUP BY f)
SELECT a.f AS family_a, b.f AS family_b, a.n AS n_a, b.n AS n_b,
  (SELECT count(*) FROM used x JOIN used y ON x.r = y.r WHERE x.f = a.f AND y.f = b.f) AS n_common
FROM sizes a JOIN sizes b ON a.f < b.f"""
    q["extract_stream_distinct"] = f"SELECT DISTINCT {_EXTRACT} FROM bom_extract"
    q["extraction_counts_windowed"] = f"""WITH {PARSED}
SELECT date_trunc('day', ts) AS window_start, date_trunc('day', ts) + INTERVAL 1 DAY AS window_end,
  count(*) AS n_rows, count(DISTINCT ({SCOPE}, ts)) AS n_extractions
FROM parsed WHERE ts IS NOT NULL GROUP BY 1, 2"""
    reg = [("perimeter", i + 1, n, t) for i, (n, t) in enumerate(
        [("filterName", "string"), ("familyName", "string"), ("bodyName", "string"),
         ("timestampExtraction", "timestamp"), ("processingTime", "timestamp")])]
    for role in ("parts", "parts_history"):
        reg += [(role, i + 1, n, "string") for i, (n, _) in enumerate(PARTS_SOURCES)]
    values = ", ".join(f"('{r}', {p}, '{n}', '{t}')" for r, p, n, t in reg)
    q["output_table_registration"] = (
        f"SELECT table_role, CAST(position AS INT) AS position, column_name, data_type "
        f"FROM (VALUES {values}) AS v(table_role, position, column_name, data_type)"
    )
    return q
