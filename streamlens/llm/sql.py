"""What the exact corpus queries compute, in DuckDB's SQL."""

# Rows that share an id are ordered by their content, which this statement leaves open.
DOCUMENT_SHARDS = """
    WITH drawn AS (
        SELECT doc_id, source, coalesce(strlen(text), 0) + 1 AS size,
               row_number() OVER (PARTITION BY source ORDER BY md5('0:' || doc_id)) - 1 AS rank,
               count(*) OVER (PARTITION BY source) AS members, count(*) OVER () AS total,
               ('0x' || left(md5(concat_ws(':', '0', source)), 8))::BIGINT / pow(2, 32) AS phase
        FROM documents
    ), placed AS (
        SELECT *, row_number() OVER (ORDER BY (rank + phase) / members, source NULLS FIRST) - 1 AS position
        FROM drawn
    )
    SELECT doc_id, size, (position * 16 // total)::INT AS shard, position - (shard * total + 15) // 16 AS slot
    FROM placed
"""

REPEATED_BYTES = """
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS number, doc_id, encode(coalesce(text, '')) AS content FROM documents
    ), windows AS (
        SELECT number, start, md5_number(content[start + 1 : start + 200]) AS digest
        FROM (SELECT *, unnest(range(octet_length(content) - 199)) AS start FROM texts)
    ), repeated AS (
        SELECT number, start FROM windows QUALIFY count(*) OVER (PARTITION BY digest) > 1
        UNION ALL
        SELECT number, octet_length(content) FROM texts
    ), gaps AS (
        SELECT number, start, lag(start + 200) OVER (PARTITION BY number ORDER BY start) AS covered FROM repeated
    ), kept AS (
        SELECT doc_id, octet_length(content) AS n_bytes,
               count(*) FILTER (start < octet_length(content) AND start > coalesce(covered, -1)) AS n_spans,
               unhex(string_agg(hex(content[coalesce(covered, 0) + 1 : start]), '' ORDER BY start)) AS rest
        FROM gaps JOIN texts USING (number)
        GROUP BY number, doc_id, content
    )
    SELECT doc_id, n_bytes, n_bytes - octet_length(rest) AS n_removed, n_spans, sha256(rest) AS kept_sha256 FROM kept
"""
