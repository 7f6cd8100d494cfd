"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each constant is a complete query over views named ``expression_matrix``,
``matrix_header`` and ``gene_clusters``, written independently of the Spark
plans so the test suite can compare the two.  Queries with parameters use the
jobs' defaults.  Jobs whose answer is an estimate (approximate distinct counts
and quantiles) have no SQL here; their tests bound the error instead.
"""

# A plain finite decimal: sign, digits with an optional point, optional exponent.
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_VALUE = (f"CASE WHEN regexp_full_match(trim(raw), '{_DECIMAL}') "
          f"AND isfinite(TRY_CAST(trim(raw) AS DOUBLE)) THEN TRY_CAST(trim(raw) AS DOUBLE) END")

# Data rows: no repeated header line, exactly as many cells as the header has genes.
_DATA_ROWS = """
data_rows AS (
    SELECT m.*
    FROM expression_matrix m
    WHERE m.subject_id IS DISTINCT FROM 'PATIENT_ID'
      AND len(m.cells) = (SELECT count(*) - 2 FROM matrix_header)
)"""

# Catalogue tokens and their weight at each matching header position.
_MEMBERS = """
tokens AS (
    SELECT cluster_id AS set_id, unnest(string_split(subunits, ';')) AS member
    FROM gene_clusters
),
members AS (
    SELECT t.set_id, h.position, count(*) AS weight
    FROM tokens t JOIN matrix_header h ON h.name = t.member AND h.position >= 2
    GROUP BY t.set_id, h.position
)"""


def _kept(arm_case: str) -> str:
    return f"""
kept AS (
    SELECT subject_id, diagnosis, cells, {arm_case} AS arm
    FROM data_rows
),
cells AS (
    SELECT subject_id, diagnosis, arm, position, raw, {_VALUE} AS value
    FROM (SELECT subject_id, diagnosis, arm, unnest(cells) AS raw,
                 generate_subscripts(cells, 1) + 1 AS position
          FROM kept WHERE arm IS NOT NULL)
),
obs AS (
    SELECT m.set_id, c.subject_id, c.diagnosis, c.arm,
           coalesce(sum(c.value * m.weight), 0) AS score,
           CASE WHEN sum(CASE WHEN c.value IS NULL THEN m.weight ELSE 0 END) = 0
                THEN coalesce(sum(c.value * m.weight), 0) END AS strict_score,
           sum(CASE WHEN c.value IS NULL THEN m.weight ELSE 0 END) AS missing_cells
    FROM cells c JOIN members m USING (position)
    GROUP BY m.set_id, c.subject_id, c.diagnosis, c.arm
)"""


_ALLOW_ARMS = "CASE WHEN diagnosis = '1' THEN 'control' WHEN diagnosis IN ('4', '5') THEN 'case' END"
_DENY_ARMS = ("CASE WHEN diagnosis IN ('NA', '2', '3', '6') THEN NULL "
              "WHEN diagnosis = '1' THEN 'control' ELSE 'case' END")
_MCI_ARMS = "CASE WHEN diagnosis = '1' THEN 'control' WHEN diagnosis IN ('2', '3') THEN 'case' END"


# t is null when an arm is empty or the root is 0; a root below 1e-13 of the means'
# magnitude is summation residue (equal scores added in another order) and counts as 0.
def _report(score: str = "score") -> str:
    return f"""
stats AS (
    SELECT set_id,
           count({score}) FILTER (WHERE arm = 'case') AS n_case,
           avg({score}) FILTER (WHERE arm = 'case') AS mean_case,
           var_pop({score}) FILTER (WHERE arm = 'case') AS var_case,
           count({score}) FILTER (WHERE arm = 'control') AS n_control,
           avg({score}) FILTER (WHERE arm = 'control') AS mean_control,
           var_pop({score}) FILTER (WHERE arm = 'control') AS var_control
    FROM obs GROUP BY set_id
),
report AS (
    SELECT set_id,
           CASE WHEN n_case > 0 AND n_control > 0
                 AND sqrt(var_case / n_case + var_control / n_control) > 0
                 AND sqrt(var_case / n_case + var_control / n_control)
                     > 1e-13 * (abs(mean_case) + abs(mean_control))
                THEN (mean_case - mean_control) / sqrt(var_case / n_case + var_control / n_control)
           END AS t_score,
           mean_case, mean_control, n_case, n_control,
           sqrt(var_case) AS std_case, sqrt(var_control) AS std_control
    FROM stats
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_REPORT_COLUMNS = "set_id, t_score, mean_case, mean_control, n_case, n_control, std_case, std_control"

CLUSTER_T_REPORT = (_with(_DATA_ROWS, _MEMBERS, _kept(_ALLOW_ARMS), _report())
                    + f"\nSELECT {_REPORT_COLUMNS} FROM report")

T_SCORES = _with(_DATA_ROWS, _MEMBERS, _kept(_ALLOW_ARMS), _report()) + "\nSELECT set_id, t_score FROM report"

TOP_TEN_CLUSTERS = _with(_DATA_ROWS, _MEMBERS, _kept(_ALLOW_ARMS), _report()) + """
SELECT set_id, t_score,
       CAST(row_number() OVER (ORDER BY t_score DESC NULLS LAST, set_id) AS INTEGER) AS rank
FROM report QUALIFY rank <= 10"""

BOTTOM_TEN_CLUSTERS = _with(_DATA_ROWS, _MEMBERS, _kept(_ALLOW_ARMS), _report()) + """
SELECT set_id, t_score,
       CAST(row_number() OVER (ORDER BY t_score ASC, set_id) AS INTEGER) AS rank
FROM report WHERE t_score IS NOT NULL QUALIFY rank <= 10"""

TOP_TEN_STRICT = _with(_DATA_ROWS, _MEMBERS, _kept(_ALLOW_ARMS), _report("strict_score")) + """
SELECT set_id, t_score, n_case, n_control,
       CAST(row_number() OVER (ORDER BY t_score DESC NULLS LAST, set_id) AS INTEGER) AS rank
FROM report QUALIFY rank <= 10"""

TOP_TEN_DENY_LIST = _with(_DATA_ROWS, _MEMBERS, _kept(_DENY_ARMS), _report()) + """
SELECT set_id, t_score, n_case, n_control,
       CAST(row_number() OVER (ORDER BY t_score DESC NULLS LAST, set_id) AS INTEGER) AS rank
FROM report QUALIFY rank <= 10"""

TOP_TEN_IMPAIRED_VS_UNIMPAIRED = _with(_DATA_ROWS, _MEMBERS, _kept(_MCI_ARMS), _report()) + """
SELECT set_id, t_score, n_case, n_control,
       CAST(row_number() OVER (ORDER BY t_score DESC NULLS LAST, set_id) AS INTEGER) AS rank
FROM report QUALIFY rank <= 10"""

_LATEST_ROWS = """
latest AS (
    SELECT subject_id,
           arg_max(diagnosis, (loaded_at, run_at, batch_id)) AS diagnosis,
           arg_max(cells, (loaded_at, run_at, batch_id)) AS cells
    FROM data_rows GROUP BY subject_id
)"""

TOP_TEN_LATEST_PROFILE = _with(
    _DATA_ROWS, _LATEST_ROWS, _MEMBERS,
    _kept(_ALLOW_ARMS).replace("FROM data_rows", "FROM latest"), _report()) + """
SELECT set_id, t_score,
       CAST(row_number() OVER (ORDER BY t_score DESC NULLS LAST, set_id) AS INTEGER) AS rank
FROM report QUALIFY rank <= 10"""

_ORGANISM_MEMBERS = """
tokens AS (
    SELECT cluster_id AS set_id, coalesce(organism, 'unknown') AS organism,
           unnest(string_split(subunits, ';')) AS member
    FROM gene_clusters
),
members AS (
    SELECT t.set_id, t.organism, h.position, count(*) AS weight
    FROM tokens t JOIN matrix_header h ON h.name = t.member AND h.position >= 2
    GROUP BY t.set_id, t.organism, h.position
)"""

TOP_FIVE_PER_ORGANISM = _with(
    _DATA_ROWS, _ORGANISM_MEMBERS,
    _kept(_ALLOW_ARMS).replace("SELECT m.set_id, c.subject_id", "SELECT m.set_id, m.organism, c.subject_id")
    .replace("GROUP BY m.set_id, c.subject_id", "GROUP BY m.set_id, m.organism, c.subject_id"),
    _report().replace("FROM obs GROUP BY set_id", "FROM obs GROUP BY organism, set_id")
    .replace("SELECT set_id,\n           count", "SELECT organism, set_id,\n           count")
    .replace("    SELECT set_id,\n           CASE", "    SELECT organism, set_id,\n           CASE")) + """
SELECT organism, set_id, t_score,
       CAST(row_number() OVER (PARTITION BY organism ORDER BY t_score DESC NULLS LAST, set_id)
            AS INTEGER) AS rank
FROM report QUALIFY rank <= 5"""

ARM_MOMENTS = _with(_DATA_ROWS, _MEMBERS, _kept(_ALLOW_ARMS)) + """
SELECT set_id,
       count(*) FILTER (WHERE arm = 'control') AS n_control,
       coalesce(sum(score) FILTER (WHERE arm = 'control'), 0) AS sum_control,
       coalesce(sum(score * score) FILTER (WHERE arm = 'control'), 0) AS sumsq_control,
       count(*) FILTER (WHERE arm = 'case') AS n_case,
       coalesce(sum(score) FILTER (WHERE arm = 'case'), 0) AS sum_case,
       coalesce(sum(score * score) FILTER (WHERE arm = 'case'), 0) AS sumsq_case
FROM obs GROUP BY set_id"""

COHORT_MOMENTS = _with(_DATA_ROWS, _MEMBERS, _kept(_ALLOW_ARMS)) + """
SELECT set_id, arm, count(*) AS n, sum(score) AS total, sum(score * score) AS total_sq
FROM obs GROUP BY set_id, arm"""

COHORT_SUMMARY = _with(_DATA_ROWS, _MEMBERS, _kept(_ALLOW_ARMS)) + """
SELECT set_id, arm, count(strict_score) AS n, avg(strict_score) AS mean,
       var_pop(strict_score) AS variance
FROM obs GROUP BY set_id, arm"""

SET_SCORES = (_with(_DATA_ROWS, _MEMBERS, _kept(_DENY_ARMS))
              + "\nSELECT set_id, subject_id, diagnosis, score FROM obs")

SET_SCORES_STRICT = (_with(_DATA_ROWS, _MEMBERS, _kept(_DENY_ARMS))
                     + "\nSELECT set_id, subject_id, diagnosis, strict_score AS score FROM obs")

CLUSTER_SCORE_TABLE = (_with(_DATA_ROWS, _MEMBERS, _kept(_ALLOW_ARMS))
                       + "\nSELECT set_id, subject_id, diagnosis, arm, score, missing_cells FROM obs")

JOIN_MEMBERS = _with(_DATA_ROWS, _MEMBERS, _kept(_DENY_ARMS)) + """
SELECT c.subject_id, c.diagnosis, t.set_id, h.name AS feature_id, c.position,
       coalesce(c.value, 0) AS value
FROM cells c
JOIN matrix_header h ON h.position = c.position
JOIN tokens t ON t.member = h.name"""

# Default lookup request: every catalogue ID and the unknown ID -1.
_REQUESTED = """
requested AS (
    SELECT DISTINCT cluster_id AS set_id FROM gene_clusters
    UNION SELECT -1
)"""

CLUSTER_REPORT_LOOKUP = _with(
    _DATA_ROWS, _MEMBERS, _kept(_ALLOW_ARMS), _report("strict_score"), _REQUESTED) + f"""
SELECT r.set_id, {', '.join('p.' + c for c in _REPORT_COLUMNS.split(', ')[1:])},
       r.set_id IN (SELECT cluster_id FROM gene_clusters) AS found
FROM requested r LEFT JOIN report p USING (set_id)"""

LOOKUP_SETS = _with(_MEMBERS, _REQUESTED) + """
SELECT r.set_id, r.set_id IN (SELECT cluster_id FROM gene_clusters) AS found,
       CASE WHEN r.set_id IN (SELECT cluster_id FROM gene_clusters)
            THEN coalesce((SELECT list_sort(list(t.member)) FROM tokens t WHERE t.set_id = r.set_id),
                          []::VARCHAR[]) END AS members
FROM requested r"""

FEATURE_T_SCORES = _with(_DATA_ROWS) + f"""
, kept AS (
    SELECT subject_id, diagnosis, cells, {_ALLOW_ARMS} AS arm FROM data_rows
),
cells AS (
    SELECT subject_id, diagnosis, arm, position, {_VALUE} AS value
    FROM (SELECT subject_id, diagnosis, arm, unnest(cells) AS raw,
                 generate_subscripts(cells, 1) + 1 AS position
          FROM kept WHERE arm IS NOT NULL)
),
obs AS (
    SELECT position, subject_id, diagnosis, arm, coalesce(sum(value), 0) AS score
    FROM cells GROUP BY ALL
),
stats AS (
    SELECT position,
           count(score) FILTER (WHERE arm = 'case') AS n_case,
           avg(score) FILTER (WHERE arm = 'case') AS mean_case,
           var_pop(score) FILTER (WHERE arm = 'case') AS var_case,
           count(score) FILTER (WHERE arm = 'control') AS n_control,
           avg(score) FILTER (WHERE arm = 'control') AS mean_control,
           var_pop(score) FILTER (WHERE arm = 'control') AS var_control
    FROM obs GROUP BY position
)
SELECT h.position, h.name AS feature_id,
       CASE WHEN n_case > 0 AND n_control > 0
             AND sqrt(var_case / n_case + var_control / n_control) > 0
             AND sqrt(var_case / n_case + var_control / n_control)
                 > 1e-13 * (abs(mean_case) + abs(mean_control))
            THEN (mean_case - mean_control) / sqrt(var_case / n_case + var_control / n_control)
       END AS t_score,
       mean_case, mean_control, coalesce(n_case, 0) AS n_case, coalesce(n_control, 0) AS n_control
FROM matrix_header h LEFT JOIN stats s USING (position)
WHERE h.position >= 2"""

_COHORT = ("CASE WHEN diagnosis = '1' THEN 'nci' WHEN diagnosis IN ('2', '3') THEN 'mci' "
           "WHEN diagnosis IN ('4', '5') THEN 'ad' ELSE 'other' END")

_ALL_CELLS = f"""
all_cells AS (
    SELECT *, {_VALUE} AS value
    FROM (SELECT subject_id, diagnosis, batch_id, loaded_at, {_COHORT} AS cohort,
                 unnest(cells) AS raw, generate_subscripts(cells, 1) + 1 AS position
          FROM data_rows)
)"""

FEATURE_ARM_SUMMARY = _with(_DATA_ROWS, _ALL_CELLS) + """
SELECT c.cohort, c.position, h.name AS feature_id, count(value) AS n,
       count(*) - count(value) AS n_missing, avg(value) AS mean, stddev_pop(value) AS std
FROM all_cells c JOIN matrix_header h USING (position)
GROUP BY c.cohort, c.position, h.name"""

CELL_PARSE_AUDIT = _with(_DATA_ROWS, _ALL_CELLS) + """
SELECT h.position, h.name AS feature_id,
       count(c.raw) AS n_cells,
       count(c.raw) FILTER (WHERE c.value IS NULL) AS n_missing,
       count(c.raw) FILTER (WHERE c.raw = 'NA') AS n_na,
       count(c.raw) FILTER (WHERE c.raw = '') AS n_empty,
       count(c.raw) FILTER (WHERE c.raw <> trim(c.raw)) AS n_padded
FROM matrix_header h LEFT JOIN all_cells c USING (position)
WHERE h.position >= 2
GROUP BY h.position, h.name"""

MATRIX_INGEST_LONG = _with(_DATA_ROWS, _ALL_CELLS) + """
SELECT c.subject_id, c.diagnosis, c.batch_id, c.position, h.name AS feature_id, c.raw,
       c.value, c.loaded_at
FROM all_cells c JOIN matrix_header h USING (position)"""

COHORT_LONG_EXPORT = _with(_DATA_ROWS, _ALL_CELLS) + """
SELECT c.cohort, c.subject_id, c.diagnosis, c.position, h.name AS feature_id, c.raw, c.value
FROM all_cells c JOIN matrix_header h USING (position)"""

DROP_HEADER_ROWS = """
SELECT * FROM expression_matrix
WHERE NOT (subject_id IS NOT DISTINCT FROM 'PATIENT_ID'
           AND diagnosis IS NOT DISTINCT FROM 'DIAGNOSIS'
           AND cells IS NOT DISTINCT FROM
               (SELECT list(name ORDER BY position) FROM matrix_header WHERE position >= 2))"""

EXCLUDE_CODES = _with(_DATA_ROWS) + """
SELECT * FROM data_rows WHERE diagnosis IS NULL OR diagnosis NOT IN ('NA', '2', '3', '6')"""

SELECT_ALZHEIMERS_COHORT = _with(_DATA_ROWS) + "\nSELECT * FROM data_rows WHERE diagnosis IN ('4', '5')"

ASSIGN_COHORT = _with(_DATA_ROWS) + f"""
SELECT subject_id, diagnosis, loaded_at, {_COHORT} AS cohort FROM data_rows"""

ASSIGN_ARM = _with(_DATA_ROWS) + f"""
SELECT subject_id, diagnosis, loaded_at, {_DENY_ARMS} AS arm
FROM data_rows WHERE diagnosis IS NULL OR diagnosis NOT IN ('NA', '2', '3', '6')"""

COHORT_COUNTS = _with(_DATA_ROWS) + f"""
SELECT {_COHORT} AS cohort, count(*) AS n_rows, count(DISTINCT subject_id) AS n_subjects
FROM data_rows GROUP BY 1"""

COHORT_EXPORT_AS_CODED = _with(_DATA_ROWS) + """
SELECT CASE WHEN diagnosis = '1' THEN 'nci' WHEN diagnosis IN ('2', '3') THEN 'mci'
            WHEN diagnosis = '4' THEN 'ad' ELSE 'other' END AS cohort,
       subject_id, diagnosis, count(*) AS n_rows
FROM data_rows GROUP BY 1, 2, 3"""

DIAGNOSIS_CODE_AUDIT = _with(_DATA_ROWS) + """
SELECT diagnosis, count(*) AS n_rows, count(DISTINCT subject_id) AS n_subjects,
       coalesce(diagnosis IN ('1', '2', '3', '4', '5', '6', 'NA'), false) AS documented
FROM data_rows GROUP BY diagnosis"""

MATRIX_WIDTH_AUDIT = """
SELECT subject_id, diagnosis, batch_id, loaded_at, CAST(len(cells) AS BIGINT) AS n_cells,
       (SELECT count(*) - 2 FROM matrix_header) AS expected
FROM expression_matrix
WHERE subject_id IS DISTINCT FROM 'PATIENT_ID'
  AND len(cells) IS DISTINCT FROM (SELECT count(*) - 2 FROM matrix_header)"""

DUPLICATE_ROW_AUDIT = """
SELECT subject_id, diagnosis, batch_id, run_at, loaded_at, count(*) AS copies
FROM expression_matrix
WHERE subject_id IS DISTINCT FROM 'PATIENT_ID'
GROUP BY subject_id, diagnosis, cells, batch_id, run_at, loaded_at
HAVING count(*) >= 2"""

DEDUPE_EXACT_ROWS = """
SELECT subject_id, diagnosis, cells, batch_id, run_at, loaded_at, count(*) AS copies
FROM expression_matrix
GROUP BY subject_id, diagnosis, cells, batch_id, run_at, loaded_at"""

LATE_ARRIVAL_AUDIT = _with(_DATA_ROWS) + """
SELECT subject_id, batch_id, run_at, loaded_at,
       (epoch_us(loaded_at) - epoch_us(run_at)) / 3600000000.0 AS delay_hours
FROM data_rows
WHERE (epoch_us(loaded_at) - epoch_us(run_at)) / 3600000000.0 > 48"""

SUBJECT_DIAGNOSIS_CONFLICTS = _with(_DATA_ROWS) + """
SELECT subject_id, list_sort(list(DISTINCT diagnosis)) AS diagnoses, count(*) AS n_rows,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       arg_max(diagnosis, (loaded_at, run_at, batch_id, diagnosis)) AS latest_diagnosis
FROM data_rows GROUP BY subject_id
HAVING count(DISTINCT diagnosis) >= 2"""

HEADER_FEATURE_AUDIT = """
SELECT name, list_sort(list(position)) AS positions, count(*) AS n_positions,
       coalesce(regexp_full_match(name, '[0-9]+'), false) AS numeric
FROM matrix_header WHERE position >= 2
GROUP BY name
HAVING count(*) >= 2 OR NOT coalesce(regexp_full_match(name, '[0-9]+'), false)"""

REFERENCE_POOL_BATCH_DRIFT = _with(_DATA_ROWS) + f"""
, ref_rows AS (
    SELECT batch_id, cells FROM data_rows WHERE subject_id = 'REF_POOL'
),
ref_values AS (
    SELECT batch_id, {_VALUE} AS value
    FROM (SELECT batch_id, unnest(cells) AS raw FROM ref_rows)
),
per_batch AS (
    SELECT r.batch_id, r.n_rows, v.n_values, v.mean_value, v.total
    FROM (SELECT batch_id, count(*) AS n_rows FROM ref_rows GROUP BY batch_id) r
    JOIN (SELECT batch_id, count(value) AS n_values, avg(value) AS mean_value,
                 sum(value) AS total
          FROM ref_values GROUP BY batch_id) v USING (batch_id)
)
SELECT batch_id, n_rows, n_values, mean_value,
       mean_value - (SELECT sum(total) / sum(n_values) FROM per_batch) AS drift
FROM per_batch"""

SUBJECT_PROFILES = _with(_DATA_ROWS) + """
SELECT subject_id,
       arg_max(diagnosis, (loaded_at, run_at, batch_id, diagnosis, cells)) AS diagnosis,
       arg_max(cells, (loaded_at, run_at, batch_id, diagnosis, cells)) AS cells,
       arg_max(batch_id, (loaded_at, run_at, batch_id, diagnosis, cells)) AS batch_id,
       arg_max(run_at, (loaded_at, run_at, batch_id, diagnosis, cells)) AS run_at,
       max(loaded_at) AS loaded_at, count(*) AS n_profiles
FROM data_rows GROUP BY subject_id"""

CATALOGUE_POOLED_SETS = """
WITH tokens AS (
    SELECT cluster_id AS set_id, unnest(string_split(subunits, ';')) AS member
    FROM gene_clusters
),
lists AS (
    SELECT set_id, list_sort(list(member)) AS members,
           count(DISTINCT member) FILTER (WHERE member <> '') AS n_distinct
    FROM tokens GROUP BY set_id
)
SELECT c.set_id, c.n_rows, coalesce(len(l.members), 0) AS n_members,
       coalesce(l.n_distinct, 0) AS n_distinct, coalesce(l.members, []::VARCHAR[]) AS members
FROM (SELECT cluster_id AS set_id, count(*) AS n_rows FROM gene_clusters GROUP BY 1) c
LEFT JOIN lists l USING (set_id)"""

CATALOGUE_DUPLICATE_IDS = """
SELECT cluster_id AS set_id, count(*) AS n_rows, list_sort(list(DISTINCT cluster_name)) AS names,
       count(DISTINCT coalesce(subunits, chr(0) || 'null')) = 1 AS same_members
FROM gene_clusters GROUP BY cluster_id HAVING count(*) >= 2"""

_MATCHED_TOKENS = """
tokens AS (
    SELECT cluster_id AS set_id, unnest(string_split(subunits, ';')) AS member
    FROM gene_clusters
),
names AS (SELECT DISTINCT name FROM matrix_header WHERE position >= 2)"""

CATALOGUE_MEMBER_COVERAGE = _with(_MATCHED_TOKENS) + """
, counts AS (
    SELECT set_id, count(*) AS n_members,
           count(*) FILTER (WHERE member IN (SELECT name FROM names)) AS n_matched
    FROM tokens GROUP BY set_id
)
SELECT i.set_id, coalesce(n_members, 0) AS n_members, coalesce(n_matched, 0) AS n_matched,
       coalesce(n_members, 0) - coalesce(n_matched, 0) AS n_unmatched,
       CASE WHEN n_members > 0 THEN n_matched / n_members END AS coverage
FROM (SELECT DISTINCT cluster_id AS set_id FROM gene_clusters) i LEFT JOIN counts USING (set_id)"""

FEATURE_CLUSTER_COUNTS = _with(_MATCHED_TOKENS) + """
SELECT n.name AS feature_id, count(DISTINCT t.set_id) AS n_clusters, count(t.set_id) AS n_listings
FROM names n LEFT JOIN tokens t ON t.member = n.name
GROUP BY n.name"""

CATALOGUE_INGEST_MEMBERS = """
WITH names AS (SELECT DISTINCT name FROM matrix_header WHERE position >= 2),
tokens AS (
    SELECT cluster_id AS set_id, unnest(string_split(subunits, ';')) AS member,
           CAST(generate_subscripts(string_split(subunits, ';'), 1) AS INTEGER) AS ordinal
    FROM gene_clusters
)
SELECT set_id, member, ordinal, member IN (SELECT name FROM names) AS matched FROM tokens"""

CATALOGUE_TOKEN_AUDIT = """
WITH names AS (SELECT list(DISTINCT name) AS l FROM matrix_header WHERE position >= 2),
audited AS (
    SELECT cluster_id AS set_id, cluster_name, subunits IS NULL AS null_list,
           coalesce(len(list_filter(string_split(subunits, ';'), lambda t: t = '')), 0) AS empty_tokens,
           coalesce(len(list_filter(string_split(subunits, ';'), lambda t: t <> trim(t))), 0)
               AS padded_tokens,
           coalesce(len(string_split(subunits, ';'))
                    - len(list_distinct(string_split(subunits, ';'))), 0) AS repeated_tokens,
           coalesce(len(list_filter(string_split(subunits, ';'),
                                    lambda t: t <> '' AND NOT list_contains(names.l, t))), 0)
               AS unknown_tokens
    FROM gene_clusters, names
)
SELECT * FROM audited
WHERE null_list OR empty_tokens > 0 OR padded_tokens > 0 OR repeated_tokens > 0
   OR unknown_tokens > 0"""

CATALOGUE_EXPORT = "SELECT cluster_id, cluster_name, organism, synonyms, subunits FROM gene_clusters"

READ_TYPED_TABLE = _with(_DATA_ROWS) + f"""
SELECT subject_id,
       CASE WHEN regexp_full_match(trim(diagnosis), '[+-]?[0-9]+(\\.0*)?')
            THEN TRY_CAST(regexp_replace(trim(diagnosis), '\\.0*$', '') AS INTEGER) END
           AS diagnosis_code,
       list_transform(cells, lambda raw: {_VALUE}) AS "values",
       loaded_at
FROM data_rows"""

_ORDERED_TEXTS = """
ordered AS (
    SELECT *, list_concat([subject_id, diagnosis], {cells}) AS texts FROM data_rows
),
texts AS (
    SELECT {groups} subject_id, loaded_at, run_at, batch_id, diagnosis, cells,
           unnest(texts) AS text, CAST(generate_subscripts(texts, 1) - 1 AS INTEGER) AS position
    FROM ordered
)"""

COHORT_TRANSPOSED_EXPORT = _with(
    _DATA_ROWS,
    _ORDERED_TEXTS.format(cells="cells", groups=f"{_COHORT} AS cohort,")) + """
, body AS (
    SELECT cohort, position,
           list(text ORDER BY subject_id, loaded_at, run_at, batch_id, diagnosis, cells) AS cells
    FROM texts GROUP BY cohort, position
)
SELECT g.cohort, h.position, h.name, coalesce(b.cells, []::VARCHAR[]) AS cells
FROM matrix_header h
CROSS JOIN (SELECT unnest(['nci', 'mci', 'ad', 'other']) AS cohort) g
LEFT JOIN body b ON b.cohort = g.cohort AND b.position = h.position"""

TAGGED_MATRIX_EXPORT = _with(
    _DATA_ROWS,
    _ORDERED_TEXTS.format(cells="list_transform(cells, lambda c: '(' || c || ';' || diagnosis || ')')",
                          groups="")) + """
, body AS (
    SELECT position,
           list(text ORDER BY subject_id, loaded_at, run_at, batch_id, diagnosis, cells) AS cells
    FROM texts GROUP BY position
)
SELECT h.position, h.name, coalesce(b.cells, []::VARCHAR[]) AS cells
FROM matrix_header h LEFT JOIN body b USING (position)"""

WEEKLY_CLUSTER_T_SCORES = _with(
    _DATA_ROWS.replace("SELECT m.*", "SELECT m.* REPLACE (date_trunc('week', m.run_at AT TIME ZONE 'UTC') AS run_at)"),
    _MEMBERS,
    _kept(_ALLOW_ARMS).replace("SELECT subject_id, diagnosis, cells,", "SELECT run_at AS week_start, subject_id, diagnosis, cells,")
    .replace("SELECT subject_id, diagnosis, arm, position", "SELECT week_start, subject_id, diagnosis, arm, position")
    .replace("(SELECT subject_id, diagnosis, arm, unnest", "(SELECT week_start, subject_id, diagnosis, arm, unnest")
    .replace("SELECT m.set_id, c.subject_id", "SELECT c.week_start, m.set_id, c.subject_id")
    .replace("GROUP BY m.set_id, c.subject_id", "GROUP BY c.week_start, m.set_id, c.subject_id"),
    _report().replace("FROM obs GROUP BY set_id", "FROM obs GROUP BY week_start, set_id")
    .replace("SELECT set_id,\n           count", "SELECT week_start, set_id,\n           count")
    .replace("    SELECT set_id,\n           CASE", "    SELECT week_start, set_id,\n           CASE")) + """
SELECT week_start, set_id, t_score, n_case, n_control FROM report"""

_GENE_SETS = """
tokens AS (
    SELECT cluster_id AS set_id, unnest(string_split(subunits, ';')) AS member
    FROM gene_clusters
),
gene_sets AS (
    SELECT DISTINCT set_id, member FROM tokens
    WHERE member IN (SELECT name FROM matrix_header WHERE position >= 2)
),
sizes AS (SELECT set_id, count(*) AS size FROM gene_sets GROUP BY set_id)"""

# Every pair sharing a gene, counted directly (a brute-force statement of the job).
CLUSTER_OVERLAP_PAIRS = _with(_GENE_SETS) + """
, shared AS (
    SELECT a.set_id AS set_a, b.set_id AS set_b, count(*) AS shared
    FROM gene_sets a JOIN gene_sets b ON a.member = b.member AND a.set_id < b.set_id
    GROUP BY a.set_id, b.set_id
)
SELECT set_a, set_b, shared, shared / (sa.size + sb.size - shared) AS jaccard
FROM shared JOIN sizes sa ON sa.set_id = set_a JOIN sizes sb ON sb.set_id = set_b
WHERE shared / (sa.size + sb.size - shared) >= 0.5"""

BATCH_ADJUSTED_REPORT = _with(_DATA_ROWS, _MEMBERS, f"""
pool AS (
    SELECT batch_id, {_VALUE} AS value
    FROM (SELECT batch_id, unnest(cells) AS raw FROM data_rows WHERE subject_id = 'REF_POOL')
),
drifts AS (
    SELECT batch_id, avg(value) - (SELECT avg(value) FROM pool) AS drift FROM pool GROUP BY batch_id
),
obs AS (
    SELECT set_id, subject_id, diagnosis, {_ALLOW_ARMS} AS arm, coalesce(sum((value - drift) * weight), 0) AS score
    FROM (SELECT subject_id, diagnosis, position, {_VALUE} AS value, drift
          FROM (SELECT subject_id, diagnosis, coalesce(drift, 0) AS drift, unnest(cells) AS raw,
                       generate_subscripts(cells, 1) + 1 AS position
                FROM data_rows LEFT JOIN drifts USING (batch_id) WHERE diagnosis IN ('1', '4', '5')))
    JOIN members USING (position)
    GROUP BY set_id, subject_id, diagnosis
)""", _report()) + f"\nSELECT {_REPORT_COLUMNS} FROM report"

SUBJECT_CLUSTER_ZSCORES = _with(_DATA_ROWS, _MEMBERS, _kept("'any'")) + """,
controls AS (
    SELECT set_id, avg(score) AS mean, stddev_pop(score) AS std FROM obs WHERE diagnosis = '1' GROUP BY set_id
)
SELECT subject_id, diagnosis, set_id, score,
       CASE WHEN std > 1e-13 * abs(mean) THEN (score - mean) / std END AS z_score
FROM obs LEFT JOIN controls USING (set_id)"""

CLUSTER_PROGRESSION_CHANGES = _with(_DATA_ROWS, _MEMBERS, f"""
staged AS (
    SELECT *, CASE diagnosis WHEN '1' THEN 0 WHEN '2' THEN 1 WHEN '3' THEN 1 ELSE 2 END AS stage
    FROM data_rows WHERE diagnosis IN ('1', '2', '3', '4', '5')
),
ends AS (
    SELECT subject_id, min(run_at) AS first_run, max(run_at) AS last_run,
           arg_min(stage, (run_at, loaded_at, batch_id)) AS before, arg_max(stage, (run_at, loaded_at, batch_id)) AS after,
           arg_min(cells, (run_at, loaded_at, batch_id)) AS old, arg_max(cells, (run_at, loaded_at, batch_id)) AS new
    FROM staged GROUP BY subject_id HAVING first_run <> last_run
),
courses AS (
    SELECT *, CASE WHEN after > before THEN 'advanced' WHEN after < before THEN 'reverted' ELSE 'stable' END AS course FROM ends
),
changes AS (
    SELECT o.subject_id, o.course, o.position, coalesce(n.value - o.value, 0) AS change
    FROM (SELECT *, {_VALUE} AS value FROM (SELECT subject_id, course, unnest(old) AS raw, generate_subscripts(old, 1) + 1 AS position FROM courses)) o
    JOIN (SELECT *, {_VALUE} AS value FROM (SELECT subject_id, unnest(new) AS raw, generate_subscripts(new, 1) + 1 AS position FROM courses)) n
    USING (subject_id, position)
),
scores AS (
    SELECT set_id, course, subject_id, sum(change * weight) AS score FROM changes JOIN members USING (position) GROUP BY ALL
)""") + """
SELECT set_id, course, count(*) AS n_subjects, avg(score) AS mean_change, stddev_pop(score) AS std_change,
       CASE WHEN stddev_pop(score) > 1e-13 * abs(avg(score)) THEN avg(score) * sqrt(count(*)) / stddev_pop(score) END AS t_score
FROM scores GROUP BY set_id, course"""

PROFILE_OUTLIER_REPORT = _with(_DATA_ROWS, f"""
numbered AS (SELECT *, row_number() OVER () AS row FROM data_rows),
values_of AS (
    SELECT row, position, {_VALUE} AS value
    FROM (SELECT row, unnest(cells) AS raw, generate_subscripts(cells, 1) + 1 AS position FROM numbered)
),
averages AS (SELECT position, avg(value) AS average FROM values_of GROUP BY position),
compared AS (
    SELECT row, count(value) AS n_values,
           CASE WHEN min(value) < max(value) AND min(average) FILTER (WHERE value IS NOT NULL) < max(average) FILTER (WHERE value IS NOT NULL)
                THEN corr(value, average) END AS correlation
    FROM values_of JOIN averages USING (position) GROUP BY row
)""") + """
SELECT subject_id, diagnosis, batch_id, run_at, n_values, correlation,
       (correlation - avg(correlation) OVER ()) / nullif(stddev_pop(correlation) OVER (), 0) AS deviation
FROM numbered JOIN compared USING (row)"""

CLUSTER_ENRICHMENT_SCORES = f"""
WITH gene_scores AS ({FEATURE_T_SCORES}),
ranked AS (
    SELECT position, feature_id, t_score, row_number() OVER (ORDER BY t_score DESC, position) AS rank
    FROM gene_scores WHERE t_score IS NOT NULL
),
hits AS (
    SELECT DISTINCT cluster_id AS set_id, rank, feature_id, abs(t_score) AS size
    FROM (SELECT cluster_id, unnest(string_split(subunits, ';')) AS member FROM gene_clusters) JOIN ranked ON feature_id = member
),
sizes AS (SELECT set_id, count(*) AS n_hits, sum(size) AS total, (SELECT count(*) FROM ranked) - count(*) AS n_others FROM hits GROUP BY set_id),
steps AS (  -- the running sum at every rank, for every cluster
    SELECT s.set_id, r.rank, h.rank IS NOT NULL AS hit, r.feature_id,
           sum(CASE WHEN h.rank IS NOT NULL THEN h.size / nullif(total, 0) ELSE -1 / nullif(n_others, 0) END)
               OVER (PARTITION BY s.set_id ORDER BY r.rank) AS value
    FROM sizes s CROSS JOIN ranked r LEFT JOIN hits h ON h.set_id = s.set_id AND h.rank = r.rank
),
peaks AS (
    SELECT set_id, max(value) AS high, min(value) AS low FROM steps GROUP BY set_id
),
found AS (
    SELECT set_id, CASE WHEN high >= -low - 1e-12 THEN high ELSE low END AS score FROM peaks
),
places AS (
    SELECT set_id, score, min(rank) AS place FROM steps JOIN found USING (set_id) WHERE abs(value - score) <= 1e-12 GROUP BY set_id, score
)
SELECT set_id, n_hits, CASE WHEN total > 0 AND n_others > 0 THEN score END AS enrichment_score,
       CASE WHEN total > 0 AND n_others > 0 THEN
           (SELECT list(feature_id ORDER BY rank) FROM hits h
            WHERE h.set_id = s.set_id AND CASE WHEN score > 0 THEN h.rank <= place ELSE h.rank > place END) END AS leading_edge
FROM sizes s LEFT JOIN places USING (set_id)"""

# Every observation's score without every name, written out (a brute-force statement of the job).
CLUSTER_DRIVER_GENES = _with(_DATA_ROWS, f"""
listed AS (
    SELECT cluster_id AS set_id, name AS feature_id, position, count(*) AS weight
    FROM (SELECT cluster_id, unnest(string_split(subunits, ';')) AS member FROM gene_clusters)
    JOIN matrix_header ON name = member AND position >= 2 GROUP BY ALL
),
parts AS (
    SELECT set_id, feature_id, subject_id, diagnosis, {_ALLOW_ARMS} AS arm, sum(coalesce({_VALUE}, 0) * weight) AS part
    FROM (SELECT subject_id, diagnosis, unnest(cells) AS raw, generate_subscripts(cells, 1) + 1 AS position
          FROM data_rows WHERE diagnosis IN ('1', '4', '5'))
    JOIN listed USING (position) GROUP BY ALL
),
obs AS (
    SELECT *, sum(part) OVER one AS score, count(*) OVER one AS n_names FROM parts WINDOW one AS (PARTITION BY set_id, subject_id, diagnosis)
),
compared AS (
    SELECT set_id, feature_id, min(n_names) AS n_names,
           avg(score) FILTER (WHERE arm = 'case') AS a, avg(score) FILTER (WHERE arm = 'control') AS b,
           sqrt(var_pop(score) FILTER (WHERE arm = 'case') / count(*) FILTER (WHERE arm = 'case')
                + var_pop(score) FILTER (WHERE arm = 'control') / count(*) FILTER (WHERE arm = 'control')) AS root,
           avg(score - part) FILTER (WHERE arm = 'case') AS c, avg(score - part) FILTER (WHERE arm = 'control') AS d,
           sqrt(var_pop(score - part) FILTER (WHERE arm = 'case') / count(*) FILTER (WHERE arm = 'case')
                + var_pop(score - part) FILTER (WHERE arm = 'control') / count(*) FILTER (WHERE arm = 'control')) AS rest
    FROM obs GROUP BY set_id, feature_id
)""") + """
SELECT set_id, feature_id, CASE WHEN root > 1e-13 * (abs(a) + abs(b)) THEN (a - b) / root END AS t_score,
       CASE WHEN n_names > 1 AND rest > 1e-13 * (abs(c) + abs(d)) THEN (c - d) / rest END AS t_without
FROM compared"""
