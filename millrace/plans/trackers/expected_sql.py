"""DuckDB reference queries for the expected tracker results."""

LINES = r"""
lines AS (
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS doc
    FROM recording_lines WHERE regexp_matches(line, '\S')
)"""

READINGS = rf"""{LINES},
reading_texts AS (
    SELECT *, doc ->> 'device_id' AS device_text, doc ->> 'mrn' AS mrn_text,
           try_cast(doc ->> 'time' AS DOUBLE) AS any_time, try_cast(doc ->> 'heartrate' AS DOUBLE) AS any_rate
    FROM lines
),
readings AS (
    SELECT file_name, line_no, batch_no, line, doc,
           try_cast(regexp_extract(device_text, '^\s*[+-]?\d+\s*$') AS INT) AS device_id,
           CASE WHEN regexp_full_match(mrn_text, '\s*[+-]?\d+\s*') THEN try_cast(mrn_text AS BIGINT) END AS mrn,
           CASE WHEN isfinite(any_time) THEN any_time END AS time_seconds,
           CASE WHEN abs(any_time) < 9e12 THEN make_timestamp(floor(any_time)::BIGINT * 1000000) END AS reading_time,
           CASE WHEN isfinite(any_rate) THEN any_rate END AS heartrate
    FROM reading_texts
)"""

ENRICHED_READINGS = rf"""{READINGS},
people AS (SELECT try_cast(mrn AS BIGINT) AS mrn, name FROM patients WHERE regexp_full_match(mrn, '\s*[+-]?\d+\s*')),
pairs AS (SELECT * FROM readings JOIN people USING (mrn)),
silver AS (SELECT * FROM pairs WHERE heartrate > 0)"""

DAILY_PATIENT_AVERAGES = f"""
WITH {ENRICHED_READINGS}
SELECT mrn, name, reading_time::DATE AS reading_date, avg(heartrate) AS avg_heartrate FROM silver GROUP BY ALL
"""

READINGS_WITH_PATIENTS = f"WITH {ENRICHED_READINGS} SELECT device_id, mrn, heartrate, reading_time, name FROM silver"

CORRUPT_LINES = r"""
SELECT file_name, line_no, line,
       CASE WHEN NOT regexp_matches(line, '\S') THEN 'blank'
            WHEN regexp_matches(line, '^\s*\{') THEN 'broken_object' ELSE 'not_an_object' END AS problem
FROM recording_lines
WHERE CASE WHEN json_valid(line) THEN json_type(line) != 'OBJECT' ELSE true END
"""

FIELD_TYPES = f"""
WITH {LINES},
fields AS (SELECT batch_no, each.key, each.type, each.value FROM lines, json_each(doc) AS each)
SELECT key AS field_name, min(batch_no) AS first_batch, count(*) FILTER (type != 'NULL') AS filled_lines,
       CASE WHEN bool_and(type IN ('BIGINT', 'UBIGINT') AND try_cast(value::VARCHAR AS BIGINT) IS NOT NULL)
                 FILTER (type != 'NULL') THEN 'bigint'
            WHEN bool_and(type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) FILTER (type != 'NULL') THEN 'double'
            WHEN bool_and(type = 'BOOLEAN') FILTER (type != 'NULL') THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM fields GROUP BY key
"""

VALIDATED_BATCHES = f"""
WITH {READINGS},
failure AS (SELECT min(batch_no) AS failed FROM readings WHERE mrn IS NULL)
SELECT batch_no,
       CASE WHEN batch_no = failed THEN 'failed' WHEN batch_no > failed THEN 'not_run' ELSE 'committed' END AS status,
       CASE WHEN batch_no >= failed THEN 0
            ELSE (SELECT count(*) FROM readings WHERE readings.batch_no = batches.batch_no) END AS rows_in_table
FROM (SELECT DISTINCT batch_no, (SELECT failed FROM failure) AS failed FROM recording_lines) AS batches
"""

QUARANTINED_READINGS = f"""
WITH {READINGS}
SELECT * FROM (
    SELECT file_name, line_no, line,
           list_filter([CASE WHEN mrn IS NULL THEN 'mrn_present' END,
                        CASE WHEN (heartrate > 0) IS NOT TRUE THEN 'positive_heartrate' END,
                        CASE WHEN time_seconds IS NULL THEN 'time_present' END],
                       lambda name: name IS NOT NULL) AS failed_rules
    FROM readings
) WHERE len(failed_rules) > 0
"""

LAYER_RECONCILIATION = f"""
WITH {ENRICHED_READINGS},
counted AS (
    SELECT batch_no, coalesce(heartrate > 0, false) AS passed,
           (SELECT count(*) FROM people WHERE people.mrn = readings.mrn) AS partners
    FROM readings
)
SELECT batch_no, count(*) AS bronze_rows, count(*) FILTER (NOT passed) AS refused_rows,
       count(*) FILTER (passed AND partners = 0) AS unmatched_rows,
       sum(CASE WHEN passed THEN greatest(partners - 1, 0) ELSE 0 END)::BIGINT AS extra_rows,
       sum(CASE WHEN passed THEN partners ELSE 0 END)::BIGINT AS silver_rows,
       bronze_rows = silver_rows AS counts_agree
FROM counted GROUP BY batch_no
"""

TYPED_READINGS = f"""
WITH {READINGS}
SELECT file_name, line_no, line, doc IS NULL AS unparsable, device_id, mrn, time_seconds, heartrate FROM readings
"""
