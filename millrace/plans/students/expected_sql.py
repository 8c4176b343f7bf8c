"""DuckDB reference queries that compute the expected results of the student plans.

``states`` tracks each student's state per table version; ``effect`` is the change applied in that version.
"""

STATES = """RECURSIVE
versions AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS version_no,
           max(max(changed_at)) OVER (ORDER BY batch_no) AS committed_at
    FROM student_changes GROUP BY batch_no
),
feed AS (
    SELECT * FROM student_changes JOIN versions USING (batch_no) WHERE student_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY version_no, student_id ORDER BY change_no DESC) = 1
),
states(version_no, student_id, effect, present, name, score) AS (
    SELECT DISTINCT 0::BIGINT, student_id, NULL::VARCHAR, false, NULL::VARCHAR, NULL::DOUBLE FROM feed
    UNION ALL
    SELECT version_no, student_id, effect, coalesce(effect != 'delete', present),
           CASE WHEN effect IS NULL THEN name ELSE new_name END, CASE WHEN effect IS NULL THEN score ELSE new_score END
    FROM (
        SELECT old.version_no + 1 AS version_no, old.student_id, old.present, old.name, old.score,
               feed.name AS new_name, feed.score AS new_score,
               CASE WHEN IF(old.present, change_type IN ('update', 'delete'), change_type = 'insert')
                    THEN change_type END AS effect
        FROM states AS old LEFT JOIN feed ON feed.student_id = old.student_id AND feed.version_no = old.version_no + 1
        WHERE old.version_no < (SELECT count(*) FROM versions)
    )
),
numbers AS (SELECT 0::BIGINT AS version_no UNION ALL SELECT version_no FROM versions)"""

CURRENT_STUDENTS = f"""
WITH {STATES}
SELECT student_id, name, score FROM states WHERE present AND version_no = (SELECT count(*) FROM versions)
"""

STUDENTS_AT_THIRD_VERSION = f"""
WITH {STATES}
SELECT student_id, name, score FROM states WHERE present AND version_no = (SELECT least(3, count(*)) FROM versions)
"""

STUDENTS_AT_MID_TERM = f"""
WITH {STATES}
SELECT student_id, name, score, version_no FROM states
WHERE present AND version_no = (SELECT max(version_no) FROM versions WHERE committed_at <= TIMESTAMP '2020-03-15')
"""

VERSION_HISTORY = f"""
WITH {STATES}
SELECT version_no, CASE WHEN version_no = 0 THEN 'CREATE TABLE' ELSE 'MERGE' END AS operation,
       nullif(version_no - 1, -1) AS read_version,
       count(*) FILTER (effect = 'insert') AS rows_inserted, count(*) FILTER (effect = 'update') AS rows_updated,
       count(*) FILTER (effect = 'delete') AS rows_deleted, count(*) FILTER (present) AS row_count
FROM numbers LEFT JOIN states USING (version_no) GROUP BY version_no
"""

VERSION_RETENTION = f"""
WITH {STATES}
SELECT numbers.version_no, successor.committed_at AS superseded_at,
       coalesce(superseded_at < (SELECT max(committed_at) FROM versions) - INTERVAL 168 HOURS, false) AS expired,
       CASE WHEN (superseded_at < (SELECT max(committed_at) FROM versions) - INTERVAL 168 HOURS) IS NOT TRUE
            THEN (SELECT count(*) FROM states WHERE present AND states.version_no = numbers.version_no)
            END AS readable_rows
FROM numbers LEFT JOIN versions AS successor ON successor.version_no = numbers.version_no + 1
"""

STUDENTS_AFTER_LIFECYCLE = """
WITH corrected AS (
    SELECT student_id, name, CASE WHEN name LIKE 'T%' THEN score + 1 ELSE score END AS score
    FROM student_changes WHERE batch_no = 1
),
pruned AS (SELECT * FROM corrected WHERE (score > 6 OR isnan(score)) IS NOT TRUE),
feed AS (
    SELECT * FROM student_changes WHERE batch_no != 1 AND student_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY change_no DESC) = 1
)
SELECT student_id, CASE WHEN change_type = 'update' THEN feed.name ELSE pruned.name END AS name,
       CASE WHEN change_type = 'update' THEN feed.score ELSE pruned.score END AS score
FROM pruned LEFT JOIN feed USING (student_id) WHERE change_type IS DISTINCT FROM 'delete'
UNION ALL
SELECT student_id, name, score FROM feed ANTI JOIN pruned USING (student_id) WHERE change_type = 'insert'
"""
