"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a self-contained query over the extract's tables registered as views under
their names. File order is the scan order of a view (``row_number() OVER ()``). The test
suite runs these in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

# First row per patient in file order.
PATIENT_POOL_CTE = """
pat AS (SELECT *, row_number() OVER () AS rn FROM patient),
pool AS (
  SELECT e_patid AS subject_id, e_pracid, gender, yob FROM pat
  QUALIFY row_number() OVER (PARTITION BY e_patid ORDER BY rn) = 1
)"""

# Predefined cases with matching attributes, eligible controls, pairs and the sampled controls.
COHORT_CTES = PATIENT_POOL_CTE + """,
cl AS (SELECT *, row_number() OVER () AS rn FROM case_list),
case_row AS (
  SELECT epatid, cancerdate, ageatindex, gender FROM cl WHERE pancreas = 1
  QUALIFY row_number() OVER (PARTITION BY epatid ORDER BY rn) = 1
),
cases AS (
  SELECT c.epatid AS subject_id, p.e_pracid,
         CASE WHEN c.gender = 'male' THEN 1 ELSE 2 END AS gender,
         CAST(trunc(year(CAST(try_strptime(lower(c.cancerdate), '%d%b%Y') AS DATE)) - c.ageatindex) AS INTEGER) AS yob,
         CAST(try_strptime(lower(c.cancerdate), '%d%b%Y') AS DATE) AS cancerdate
  FROM case_row c JOIN pool p ON p.subject_id = c.epatid
),
controls AS (
  SELECT * FROM pool
  WHERE subject_id NOT IN (SELECT epatid FROM registry)
    AND subject_id NOT IN (SELECT subject_id FROM cases)
),
pairs AS (
  SELECT c.subject_id AS case_id, k.subject_id AS control_id, c.yob AS case_yob, k.yob AS control_yob
  FROM cases c JOIN controls k
    ON c.e_pracid = k.e_pracid AND c.gender = k.gender AND abs(k.yob - c.yob) <= 3
),
ranked AS (
  SELECT case_id, control_id,
         CAST(row_number() OVER (PARTITION BY case_id
              ORDER BY md5('42:' || case_id || ':' || control_id), control_id) AS INTEGER) AS rank
  FROM pairs
),
sampled AS (SELECT * FROM ranked WHERE rank <= 5),
cohort AS (
  SELECT subject_id, 1 AS is_case FROM cases
  UNION ALL
  SELECT DISTINCT control_id, 0 FROM sampled
)"""

DEDUPE_PATIENT_POOL_SQL = f"WITH {PATIENT_POOL_CTE} SELECT * FROM pool"

FLAGGED_CASES_SQL = f"""WITH {PATIENT_POOL_CTE}
SELECT p.subject_id, p.e_pracid FROM pool p
WHERE p.subject_id IN (SELECT epatid FROM case_list WHERE pancreas = 1)"""

REGISTRY_CASES_SQL = f"""WITH {PATIENT_POOL_CTE},
r AS (
  SELECT epatid, CAST(min(cancerdate) AS DATE) AS cancerdate FROM registry
  WHERE site = 'pancreas' AND cancerdate IS NOT NULL AND CAST(cancerdate AS DATE) >= DATE '2011-01-01'
  GROUP BY epatid
)
SELECT p.subject_id, p.e_pracid, p.gender, p.yob, r.cancerdate FROM pool p JOIN r ON r.epatid = p.subject_id"""

CASE_DEMOGRAPHICS_SQL = f"WITH {COHORT_CTES} SELECT subject_id, e_pracid, gender, yob, cancerdate FROM cases"

ELIGIBLE_CONTROLS_SQL = f"WITH {COHORT_CTES} SELECT subject_id, e_pracid, gender, yob FROM controls"

MATCH_CONTROLS_SQL = f"WITH {COHORT_CTES} SELECT * FROM pairs"

SAMPLE_CONTROLS_SQL = f"WITH {COHORT_CTES} SELECT * FROM sampled"

DEFINE_COHORT_SQL = f"WITH {COHORT_CTES} SELECT subject_id, CAST(is_case AS INTEGER) AS is_case FROM cohort"

COHORT_COUNTS_SQL = f"""WITH {COHORT_CTES}
SELECT 'cases' AS metric, CAST(count(*) AS BIGINT) AS value FROM cases
UNION ALL SELECT 'eligible_controls', count(*) FROM controls
UNION ALL SELECT 'candidate_pairs', count(*) FROM pairs
UNION ALL SELECT 'cases_without_controls', count(*) FROM cases WHERE subject_id NOT IN (SELECT case_id FROM pairs)
UNION ALL SELECT 'chosen_pairs', count(*) FROM sampled
UNION ALL SELECT 'controls', count(*) FROM cohort WHERE is_case = 0
UNION ALL SELECT 'cohort', count(*) FROM cohort"""

STRATIFIED_SPLIT_SQL = f"""WITH {COHORT_CTES},
split_rank AS (
  SELECT subject_id, is_case,
         row_number() OVER (PARTITION BY is_case ORDER BY md5('42:' || subject_id), subject_id) AS pos,
         count(*) OVER (PARTITION BY is_case) AS n
  FROM cohort
)
SELECT subject_id, CAST(is_case AS INTEGER) AS is_case,
       CASE WHEN pos <= n - ceil(n / 5) THEN 'train'
            WHEN pos <= n - ceil(ceil(n / 5) / 2) THEN 'val'
            ELSE 'test' END AS split
FROM split_rank"""

ATTACH_REGION_SQL = f"""WITH {PATIENT_POOL_CTE},
pr AS (SELECT *, row_number() OVER () AS rn FROM practice),
lookup AS (
  SELECT CAST(trim(e_pracid) AS BIGINT) AS e_pracid, region FROM pr
  WHERE regexp_full_match(trim(e_pracid), '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY CAST(trim(e_pracid) AS BIGINT) ORDER BY rn) = 1
)
SELECT p.subject_id, p.e_pracid, l.region FROM pool p LEFT JOIN lookup l ON l.e_pracid = p.e_pracid"""

# Code-list cells unpacked: one row per piece with its 1-based position in the cell.
EXPANDED_CODELIST_CTE = """
cls AS (SELECT *, row_number() OVER () AS rn FROM codelist),
cells AS (
  SELECT medicalterm, 'medcodes' AS list, rn, string_split(medcodes, ',') AS pieces FROM cls WHERE medcodes IS NOT NULL
  UNION ALL
  SELECT medicalterm, 'readcodelist', rn, string_split(readcodelist, ',') FROM cls WHERE readcodelist IS NOT NULL
  UNION ALL
  SELECT medicalterm, 'medcodes2', rn, string_split(medcodes2, ',') FROM cls WHERE medcodes2 IS NOT NULL
),
pieces AS (
  SELECT medicalterm, list, rn, unnest(pieces) AS piece, unnest(range(1, len(pieces) + 1)) AS pos FROM cells
),
expanded AS (
  SELECT medicalterm, list, trim(piece, ' ''"[]') AS code, CAST(pos AS INTEGER) AS pos, rn FROM pieces
  WHERE trim(piece, ' ''"[]') <> ''
)"""

EXPAND_CODELIST_SQL = f"WITH {EXPANDED_CODELIST_CTE} SELECT medicalterm, list, code, pos FROM expanded"

LAB_TERMS_SQL_LIST = (
    "'MVC', 'CRP', 'Hemoglobin', 'TIBC', 'HbA1c', 'plasma_viscosity', 'ESR', 'GGT', 'lymphocyte', "
    "'platelets', 'AST', 'ALP', 'ferritin', 'MCH', 'calcium_serum', 'neutrophils', 'h_p_ylori', 'glucose', "
    "'cholesterol_triglycerides', 'bilirubin', 'anti_ttg', 'plasma_proteins', 'BP', 'amylase', 'ALT', "
    "'urea_serum', 'CA125', 'creatinine_serum', 'albumin_serum', 'WCC', 'creatinine_urine', 'iron'"
)

CODE_MAP_CTE = EXPANDED_CODELIST_CTE + f""",
code_map AS (
  SELECT list, code, medicalterm AS term,
         CASE WHEN medicalterm IN ({LAB_TERMS_SQL_LIST}) THEN 'LAB' ELSE 'MEDICAL' END
           || '//' || medicalterm || '//' || code AS mapped_code
  FROM expanded
  QUALIFY row_number() OVER (PARTITION BY list, code ORDER BY rn, pos) = 1
)"""

BUILD_CODE_MAP_SQL = f"WITH {CODE_MAP_CTE} SELECT * FROM code_map"

BRIDGE_CTE = """
md AS (SELECT *, row_number() OVER () AS rn FROM medical_dictionary),
bridge AS (
  SELECT medcodeid, cleansedreadcode AS read_code FROM md WHERE cleansedreadcode IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY medcodeid ORDER BY rn) = 1
)"""

BRIDGE_DICTIONARY_SQL = f"WITH {BRIDGE_CTE} SELECT * FROM bridge"

PARENT_CODE_FALLBACK_SQL = f"""WITH {BRIDGE_CTE},
pairs AS (SELECT DISTINCT medcodeid, value IS NOT NULL AS has_value FROM observation WHERE medcodeid IS NOT NULL)
SELECT p.medcodeid, p.has_value, b.read_code,
       CASE WHEN b.read_code IS NULL OR starts_with(b.read_code, '0') OR starts_with(b.read_code, '9')
                 OR starts_with(b.read_code, 'EMI') OR starts_with(b.read_code, '^ES') THEN NULL
            ELSE CASE WHEN p.has_value THEN 'MEASUREMENT' ELSE 'MEDICAL' END
                 || '//' || substr(b.read_code, 1, 3) || '..00//' || p.medcodeid END AS fallback_code
FROM pairs p LEFT JOIN bridge b ON b.medcodeid = p.medcodeid"""

PARENT_CODE_DICTIONARY_SQL = """
SELECT DISTINCT cleansedreadcode AS code, term FROM medical_dictionary
WHERE length(cleansedreadcode) = 7 AND NOT starts_with(cleansedreadcode, '0')
  AND NOT starts_with(cleansedreadcode, '9') AND substr(cleansedreadcode, 4, 4) = '..00'"""

DISTINCT_RAW_CODES_SQL = """
SELECT medcodeid, count(*) AS rows, count(DISTINCT e_patid) AS patients
FROM observation WHERE medcodeid IS NOT NULL GROUP BY medcodeid"""

MAPPING_COVERAGE_SQL = f"""WITH {CODE_MAP_CTE}, {BRIDGE_CTE},
codes AS (SELECT DISTINCT medcodeid FROM observation WHERE medcodeid IS NOT NULL),
tiered AS (
  SELECT CASE
    WHEN t1.mapped_code IS NOT NULL THEN 'primary'
    WHEN t2.mapped_code IS NOT NULL THEN 'read_list'
    WHEN t3.mapped_code IS NOT NULL THEN 'secondary'
    WHEN b.read_code IS NOT NULL AND NOT (starts_with(b.read_code, '0') OR starts_with(b.read_code, '9')
         OR starts_with(b.read_code, 'EMI') OR starts_with(b.read_code, '^ES')) THEN 'read_code_only'
    WHEN b.read_code IS NOT NULL THEN 'excluded'
    ELSE 'unmapped' END AS tier
  FROM codes c
  LEFT JOIN code_map t1 ON t1.list = 'medcodes' AND t1.code = c.medcodeid
  LEFT JOIN bridge b ON b.medcodeid = c.medcodeid
  LEFT JOIN code_map t2 ON t2.list = 'readcodelist' AND t2.code = b.read_code
  LEFT JOIN code_map t3 ON t3.list = 'medcodes2' AND t3.code = c.medcodeid
),
tiers AS (SELECT * FROM (VALUES ('primary'), ('read_list'), ('secondary'), ('read_code_only'),
                                ('excluded'), ('unmapped')) v(tier)),
counted AS (
  SELECT t.tier, CAST(count(x.tier) AS BIGINT) AS codes FROM tiers t LEFT JOIN tiered x ON x.tier = t.tier
  GROUP BY t.tier
)
SELECT tier, codes, codes / sum(codes) OVER () AS share FROM counted"""

INGEST_OBSERVATION_FILES_SQL = """
SELECT obsid, e_patid AS subject_id, CAST(try_strptime(obsdate, '%d/%m/%Y') AS DATE) AS time,
       'medcodeid//' || medcodeid AS code, value AS numeric_value, numunitid
FROM observation WHERE try_strptime(obsdate, '%d/%m/%Y') IS NOT NULL"""

# Prescriptions of products with a substance, with their gaps in days.
PRESCRIPTION_GAPS_CTE = """
scripts AS (
  SELECT d.issueid, d.e_patid AS subject_id, 'PRESCRIPTION//' || p.drugsubstancename AS drug_group,
         CAST(try_strptime(d.issuedate, '%d/%m/%Y') AS DATE) AS time, d.duration
  FROM drug_issue d JOIN product_dictionary p ON p.prodcodeid = d.prodcodeid
  WHERE try_strptime(d.issuedate, '%d/%m/%Y') IS NOT NULL AND p.drugsubstancename IS NOT NULL
),
gaps AS (
  SELECT *, CAST(time - lag(time) OVER (PARTITION BY subject_id, drug_group ORDER BY time, issueid) AS INTEGER) AS gap,
         row_number() OVER (PARTITION BY subject_id, drug_group ORDER BY time, issueid) AS pos
  FROM scripts
)"""

PRESCRIPTION_GAP_STATS_SQL = f"""WITH {PRESCRIPTION_GAPS_CTE}
SELECT subject_id, drug_group, count(*) AS issues, CAST(median(gap) AS DOUBLE) AS median_gap,
       coalesce(stddev_samp(gap), 0.0) AS std_gap
FROM gaps GROUP BY subject_id, drug_group"""

EPISODES_CTE = PRESCRIPTION_GAPS_CTE + """,
stats AS (
  SELECT subject_id, drug_group, median(gap) AS m, coalesce(stddev_samp(gap), 0.0) AS s
  FROM gaps GROUP BY subject_id, drug_group
),
flagged AS (
  SELECT g.*, CASE WHEN g.gap IS NULL OR g.gap > st.m + st.s + 14 THEN 1 ELSE 0 END AS start
  FROM gaps g JOIN stats st USING (subject_id, drug_group)
),
assigned AS (
  SELECT *, CAST(sum(start) OVER (PARTITION BY subject_id, drug_group ORDER BY pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS episode
  FROM flagged
)"""

ASSIGN_DRUG_EPISODES_SQL = f"WITH {EPISODES_CTE} SELECT issueid, subject_id, drug_group, time, gap, episode FROM assigned"

DRUG_EPISODES_SQL = f"""WITH {EPISODES_CTE}
SELECT subject_id, drug_group, episode, min(time) AS start_time,
       CAST(arg_max(time + CAST(coalesce(duration, 60) AS INTEGER), (time, issueid)) AS DATE) AS end_time,
       count(*) AS issues
FROM assigned GROUP BY subject_id, drug_group, episode"""


LIFESTYLE_SQL_TERMS = (
    "Non-drinker", "Drinker - unspecified", "Drinker - within limits", "Drinker - excess/disorder",
    "current or ex-smoker", "current smoker", "ex-smoker", "nicotine or tobacco use", "non-smoker",
)


def _contains_any(expr: str) -> str:
    return "(" + " OR ".join(f"contains({expr}, '{t}')" for t in LIFESTYLE_SQL_TERMS) + ")"


# Publication order of a subject's events (ascending, nulls first).
EVENT_ORDER_SQL = (
    "coalesce(code <> 'MEDS_BIRTH', true), time IS NOT NULL, time NULLS FIRST, numeric_value IS NULL, "
    "code NULLS FIRST, numeric_value NULLS FIRST, numunitid NULLS FIRST"
)

# The subject table's columns the event stages need, then every event stage in order.
EVENT_STAGES_CTE = COHORT_CTES + ",\n" + CODE_MAP_CTE.lstrip() + ",\n" + BRIDGE_CTE.lstrip() + f""",
reg_first AS (
  SELECT epatid, CAST(min(cancerdate) AS DATE) AS d FROM registry
  WHERE site = 'pancreas' AND cancerdate IS NOT NULL GROUP BY epatid
),
split_rank AS (
  SELECT subject_id, is_case,
         row_number() OVER (PARTITION BY is_case ORDER BY md5('42:' || subject_id), subject_id) AS pos,
         count(*) OVER (PARTITION BY is_case) AS n
  FROM cohort
),
subjects AS (
  SELECT s.subject_id, s.is_case, p.yob,
         CASE WHEN s.is_case = 1 THEN coalesce(r.d, k.cancerdate) END AS cancerdate,
         CASE WHEN s.pos <= s.n - ceil(s.n / 5) THEN 'train'
              WHEN s.pos <= s.n - ceil(ceil(s.n / 5) / 2) THEN 'val' ELSE 'test' END AS split
  FROM split_rank s
  LEFT JOIN pool p ON p.subject_id = s.subject_id
  LEFT JOIN reg_first r ON r.epatid = s.subject_id AND s.is_case = 1
  LEFT JOIN cases k ON k.subject_id = s.subject_id AND s.is_case = 1
),
obs AS (
  SELECT e_patid AS subject_id, CAST(try_strptime(obsdate, '%d/%m/%Y') AS DATE) AS time,
         'medcodeid//' || medcodeid AS code, value AS numeric_value, numunitid
  FROM observation
),
last_seen AS (
  SELECT subject_id, max(time) AS last_time FROM obs
  WHERE subject_id IN (SELECT subject_id FROM subjects) GROUP BY subject_id
),
windows AS (
  SELECT s.subject_id, s.is_case, l.last_time,
         CAST(CASE WHEN s.is_case = 1 THEN s.cancerdate - INTERVAL 5 YEAR
                   ELSE l.last_time - INTERVAL 6 YEAR END AS DATE) AS window_start,
         CAST(CASE WHEN s.is_case = 1 THEN s.cancerdate
                   ELSE l.last_time - INTERVAL 1 YEAR END AS DATE) AS window_end
  FROM subjects s LEFT JOIN last_seen l ON l.subject_id = s.subject_id
),
windowed AS (
  SELECT o.* FROM obs o JOIN windows w ON w.subject_id = o.subject_id
  WHERE o.time BETWEEN w.window_start AND w.window_end
),
births AS (
  SELECT subject_id, make_date(yob, 1, 1) AS time, 'MEDS_BIRTH' AS code,
         CAST(NULL AS DOUBLE) AS numeric_value, CAST(NULL AS BIGINT) AS numunitid
  FROM subjects
),
sorted AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY subject_id ORDER BY {EVENT_ORDER_SQL}) AS INTEGER) AS seq
  FROM (SELECT * FROM windowed UNION ALL SELECT * FROM births)
),
mapped AS (
  SELECT subject_id, time, code, numeric_value, numunitid, tier FROM (
    SELECT e.subject_id, e.time, e.numeric_value, e.numunitid,
      coalesce(t1.mapped_code, t2.mapped_code, t3.mapped_code,
        CASE WHEN b.read_code IS NULL OR starts_with(b.read_code, '0') OR starts_with(b.read_code, '9')
                  OR starts_with(b.read_code, 'EMI') OR starts_with(b.read_code, '^ES') THEN NULL
             ELSE CASE WHEN e.numeric_value IS NOT NULL THEN 'MEASUREMENT' ELSE 'MEDICAL' END
                  || '//' || substr(b.read_code, 1, 3) || '..00//' || e.raw END) AS code,
      CAST(CASE WHEN t1.mapped_code IS NOT NULL THEN 1 WHEN t2.mapped_code IS NOT NULL THEN 2
                WHEN t3.mapped_code IS NOT NULL THEN 3 ELSE 4 END AS INTEGER) AS tier
    FROM (SELECT *, nullif(regexp_extract(code, '//(.*)$', 1), '') AS raw FROM sorted
          WHERE code <> 'MEDS_BIRTH') e
    LEFT JOIN code_map t1 ON t1.list = 'medcodes' AND t1.code = e.raw
    LEFT JOIN bridge b ON b.medcodeid = e.raw
    LEFT JOIN code_map t2 ON t2.list = 'readcodelist' AND t2.code = b.read_code
    LEFT JOIN code_map t3 ON t3.list = 'medcodes2' AND t3.code = e.raw
  ) WHERE code IS NOT NULL
),
masked AS (
  SELECT subject_id, time, code,
         CASE WHEN {_contains_any('code')} THEN NULL ELSE numeric_value END AS numeric_value, numunitid
  FROM (SELECT subject_id, time, code, numeric_value, numunitid FROM sorted WHERE code = 'MEDS_BIRTH'
        UNION ALL SELECT subject_id, time, code, numeric_value, numunitid FROM mapped)
),
keyed_life AS (
  SELECT *, nullif(regexp_extract(code, '//(.*?//)', 1), '') AS term_key FROM masked
),
life_deduped AS (
  SELECT subject_id, time, code, numeric_value, numunitid FROM keyed_life
  WHERE NOT coalesce({_contains_any('term_key')}, false)
  UNION ALL
  SELECT subject_id, time, code, numeric_value, numunitid FROM (
    SELECT * FROM keyed_life WHERE coalesce({_contains_any('term_key')}, false)
    QUALIFY row_number() OVER (PARTITION BY subject_id, term_key
            ORDER BY time IS NULL, time, code, numunitid NULLS FIRST, numeric_value NULLS FIRST) = 1)
),
outcomes AS (
  SELECT subject_id, cancerdate AS time, 'MEDICAL//pancreas_cancer//' AS code,
         CAST(NULL AS DOUBLE) AS numeric_value, CAST(NULL AS BIGINT) AS numunitid, split
  FROM subjects WHERE cancerdate IS NOT NULL
),
same_day AS (
  SELECT subject_id, time, code, numeric_value, numunitid FROM (
    SELECT *, CASE WHEN regexp_extract(code, '^(.*?//.*?//)', 1) = '' THEN code
                   ELSE regexp_extract(code, '^(.*?//.*?//)', 1) END AS dkey
    FROM (SELECT * FROM life_deduped
          UNION ALL SELECT subject_id, time, code, numeric_value, numunitid FROM outcomes)
    QUALIFY row_number() OVER (PARTITION BY subject_id, time, dkey
            ORDER BY numeric_value IS NULL, code NULLS FIRST, numeric_value NULLS FIRST, numunitid NULLS FIRST) = 1)
),
shards AS (
  SELECT subject_id,
         CASE split WHEN 'train' THEN 'train' WHEN 'val' THEN 'tuning' WHEN 'test' THEN 'held_out' END AS split,
         CAST((row_number() OVER (PARTITION BY split ORDER BY subject_id) - 1) // 1000 AS INTEGER) AS shard
  FROM subjects
  WHERE split IN ('train', 'val', 'test') AND subject_id IN (SELECT subject_id FROM same_day)
),
streams AS (
  SELECT d.subject_id, CAST(d.time AS TIMESTAMP) AS time, d.code, CAST(d.numeric_value AS FLOAT) AS numeric_value,
         CAST(NULL AS VARCHAR) AS text_value, d.numunitid, h.split, h.shard,
         CAST(row_number() OVER (PARTITION BY d.subject_id ORDER BY {EVENT_ORDER_SQL.replace("time", "d.time")}) AS INTEGER) AS seq
  FROM same_day d JOIN shards h ON h.subject_id = d.subject_id
),
meas AS (
  SELECT nullif(replace(split_part(code, '//', 2), '/', ''), '') AS identifier, CAST(numeric_value AS DOUBLE) AS v
  FROM streams WHERE starts_with(code, 'MEASUREMENT//') AND numeric_value IS NOT NULL
),
meas_stats AS (
  SELECT identifier, count(*) AS count, median(v) AS median, stddev_samp(v) AS std FROM meas GROUP BY identifier
),
bounds AS (
  SELECT *, CASE WHEN std IS NOT NULL THEN greatest(0.0, median - 3 * std) END AS lower,
         median + 3 * std AS upper FROM meas_stats
),
rules AS (
  SELECT identifier, unitid, any_value(conversionfactor) AS factor, any_value(conversionbias) AS bias,
         any_value(validmin) AS lo, any_value(validmax) AS hi
  FROM (SELECT DISTINCT * FROM cleaning_rule WHERE identifiertype = 'MedicalTerm')
  GROUP BY identifier, unitid HAVING count(*) = 1
),
labs AS (
  SELECT l.subject_id, l.seq,
         CASE WHEN CAST(l.numeric_value AS DOUBLE) * CAST(r.factor AS DOUBLE) + coalesce(CAST(r.bias AS DOUBLE), 0.0)
                   BETWEEN CAST(r.lo AS DOUBLE) AND CAST(r.hi AS DOUBLE)
              THEN CAST(l.numeric_value AS DOUBLE) * CAST(r.factor AS DOUBLE) + coalesce(CAST(r.bias AS DOUBLE), 0.0)
         END AS numeric_value
  FROM streams l
  LEFT JOIN rules r ON r.identifier = nullif(replace(split_part(l.code, '//', 2), '/', ''), '') AND r.unitid = l.numunitid
  WHERE starts_with(l.code, 'LAB//') AND l.numeric_value IS NOT NULL
)"""

EXTRACT_WINDOW_EVENTS_SQL = f"WITH {EVENT_STAGES_CTE} SELECT * FROM windowed"

TRAJECTORY_WINDOW_SQL = f"WITH {EVENT_STAGES_CTE} SELECT * FROM windows"

SORT_EVENTS_WITH_BIRTHS_SQL = f"WITH {EVENT_STAGES_CTE} SELECT * FROM sorted"

MAP_EVENT_CODES_SQL = f"WITH {EVENT_STAGES_CTE} SELECT * FROM mapped"

MASK_LIFESTYLE_VALUES_SQL = f"WITH {EVENT_STAGES_CTE} SELECT * FROM masked"

DEDUPE_LIFESTYLE_SQL = f"WITH {EVENT_STAGES_CTE} SELECT * FROM life_deduped"

DEDUPE_SAME_DAY_SQL = f"WITH {EVENT_STAGES_CTE} SELECT * FROM same_day"

ASSIGN_SHARDS_SQL = f"WITH {EVENT_STAGES_CTE} SELECT * FROM shards"

MAP_AND_SHARD_EVENTS_SQL = f"WITH {EVENT_STAGES_CTE} SELECT * FROM streams"

MEASUREMENT_STATS_SQL = f"WITH {EVENT_STAGES_CTE} SELECT identifier, count, median, std, lower, upper FROM bounds"

CONVERT_LAB_UNITS_SQL = f"WITH {EVENT_STAGES_CTE} SELECT * FROM labs"

DROP_MEASUREMENT_OUTLIERS_SQL = f"""WITH {EVENT_STAGES_CTE}
SELECT s.subject_id, s.seq, s.numeric_value FROM streams s
JOIN bounds b ON b.identifier = nullif(replace(split_part(s.code, '//', 2), '/', ''), '')
WHERE starts_with(s.code, 'MEASUREMENT//') AND s.numeric_value IS NOT NULL
  AND CAST(s.numeric_value AS DOUBLE) BETWEEN b.lower AND b.upper"""

PROFILE_MEASUREMENTS_SQL = f"""WITH {EVENT_STAGES_CTE},
vals AS (
  SELECT nullif(replace(split_part(code, '//', 2), '/', ''), '') AS identifier, numunitid,
         CAST(numeric_value AS DOUBLE) AS v
  FROM streams WHERE numeric_value IS NOT NULL AND numunitid IS NOT NULL
),
grouped AS (
  SELECT identifier, numunitid, count(*) AS count, min(v) AS min, max(v) AS max, avg(v) AS mean,
         list_sort(list(v)) AS vs
  FROM vals GROUP BY identifier, numunitid
)
SELECT identifier, numunitid, count, min, max, mean,
       {", ".join(f"vs[CAST(floor(((count - 1) * {i} + 5) / 10) AS BIGINT) + 1] AS quantile_{i}0" for i in range(1, 10))}
FROM grouped"""
COMPARE_EXPOSURES_SQL = f"""WITH {EVENT_STAGES_CTE},
bounded AS (SELECT * FROM windows WHERE window_start IS NOT NULL AND window_end IS NOT NULL),
exposed AS (
  SELECT DISTINCT 'term' AS kind, split_part(code, '//', 2) AS name, subject_id FROM streams
  WHERE code <> 'MEDS_BIRTH' AND split_part(code, '//', 2) <> 'pancreas_cancer'
  UNION ALL
  SELECT DISTINCT 'drug', p.drugsubstancename, d.e_patid
  FROM drug_issue d JOIN product_dictionary p USING (prodcodeid) JOIN bounded w ON w.subject_id = d.e_patid
  WHERE p.drugsubstancename IS NOT NULL
    AND CAST(try_strptime(d.issuedate, '%d/%m/%Y') AS DATE) BETWEEN w.window_start AND w.window_end
),
sizes AS (SELECT count(*) FILTER (is_case = 1) AS cases, count(*) FILTER (is_case = 0) AS controls FROM bounded),
counted AS (
  SELECT kind, name, count(*) FILTER (is_case = 1) AS a, count(*) FILTER (is_case = 0) AS c
  FROM exposed JOIN bounded USING (subject_id) GROUP BY kind, name
)
SELECT kind, name, a AS cases_exposed, cases - a AS cases_unexposed, c AS controls_exposed,
       controls - c AS controls_unexposed, CAST(a * (controls - c) AS DOUBLE) / nullif((cases - a) * c, 0) AS odds_ratio
FROM counted, sizes"""

COMPARE_LAB_TRENDS_SQL = f"""WITH {EVENT_STAGES_CTE},
placed AS (
  SELECT replace(split_part(s.code, '//', 2), '/', '') AS identifier, s.subject_id, w.is_case,
         CAST(CAST(l.numeric_value AS FLOAT) AS DOUBLE) AS v,
         (SELECT min(k) FROM range(5) r(k) WHERE CAST(s.time AS DATE) >= w.window_end - to_years(CAST(k + 1 AS INTEGER))) AS k
  FROM labs l JOIN streams s USING (subject_id, seq) JOIN windows w USING (subject_id)
  WHERE l.numeric_value IS NOT NULL
),
own AS (SELECT identifier, k, is_case, subject_id, avg(v) AS m FROM placed WHERE k IS NOT NULL GROUP BY ALL)
SELECT identifier, CAST(k AS INTEGER) AS years_before, count(*) FILTER (is_case = 1) AS cases,
       count(*) FILTER (is_case = 0) AS controls, avg(m) FILTER (is_case = 1) AS case_mean,
       avg(m) FILTER (is_case = 0) AS control_mean
FROM own GROUP BY identifier, k"""

CODES_MISSING_FROM_CODELIST_SQL = f"""WITH {EVENT_STAGES_CTE},
first_terms AS (
  SELECT medcodeid, arg_min(coalesce(term, ''), file_row_number) AS term
  FROM (SELECT *, row_number() OVER () AS file_row_number FROM medical_dictionary) GROUP BY medcodeid
)
SELECT e.raw AS medcodeid, t.term, b.read_code,
       CASE WHEN b.read_code IS NULL OR regexp_matches(b.read_code, '^(0|9|EMI|\\^ES)') THEN 'dropped' ELSE 'parent_code' END AS fate,
       count(*) AS records, count(DISTINCT e.subject_id) AS subjects,
       count(DISTINCT e.subject_id) FILTER (c.is_case = 1) AS cases
FROM (SELECT subject_id, substr(code, 12) AS raw FROM sorted WHERE code <> 'MEDS_BIRTH') e
JOIN cohort c ON c.subject_id = e.subject_id
LEFT JOIN first_terms t ON t.medcodeid = e.raw
LEFT JOIN bridge b ON b.medcodeid = e.raw
WHERE e.raw NOT IN (SELECT code FROM code_map WHERE list IN ('medcodes', 'medcodes2'))
  AND (b.read_code IS NULL OR b.read_code NOT IN (SELECT code FROM code_map WHERE list = 'readcodelist'))
GROUP BY ALL"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "expand_codelist": EXPAND_CODELIST_SQL,
        "build_code_map": BUILD_CODE_MAP_SQL,
        "bridge_dictionary": BRIDGE_DICTIONARY_SQL,
        "parent_code_fallback": PARENT_CODE_FALLBACK_SQL,
        "parent_code_dictionary": PARENT_CODE_DICTIONARY_SQL,
        "distinct_raw_codes": DISTINCT_RAW_CODES_SQL,
        "mapping_coverage": MAPPING_COVERAGE_SQL,
        "ingest_observation_files": INGEST_OBSERVATION_FILES_SQL,
        "prescription_gap_stats": PRESCRIPTION_GAP_STATS_SQL,
        "assign_drug_episodes": ASSIGN_DRUG_EPISODES_SQL,
        "drug_episodes": DRUG_EPISODES_SQL,
        "extract_window_events": EXTRACT_WINDOW_EVENTS_SQL,
        "trajectory_window": TRAJECTORY_WINDOW_SQL,
        "sort_events_with_births": SORT_EVENTS_WITH_BIRTHS_SQL,
        "map_event_codes": MAP_EVENT_CODES_SQL,
        "mask_lifestyle_values": MASK_LIFESTYLE_VALUES_SQL,
        "dedupe_lifestyle": DEDUPE_LIFESTYLE_SQL,
        "dedupe_same_day": DEDUPE_SAME_DAY_SQL,
        "assign_shards": ASSIGN_SHARDS_SQL,
        "map_and_shard_events": MAP_AND_SHARD_EVENTS_SQL,
        "measurement_stats": MEASUREMENT_STATS_SQL,
        "convert_lab_units": CONVERT_LAB_UNITS_SQL,
        "drop_measurement_outliers": DROP_MEASUREMENT_OUTLIERS_SQL,
        "profile_measurements": PROFILE_MEASUREMENTS_SQL,
        "compare_exposures_before_diagnosis": COMPARE_EXPOSURES_SQL,
        "compare_lab_trends_before_diagnosis": COMPARE_LAB_TRENDS_SQL,
        "list_codes_missing_from_codelist": CODES_MISSING_FROM_CODELIST_SQL,
    }
