-- Every promotion with the highest other version in production just before it.
WITH ev AS (SELECT DISTINCT ON (name, seq) * FROM model_events ORDER BY name, seq),
periods AS (
  SELECT p.name, p.version, p.seq AS from_seq,
         (SELECT min(e.seq) FROM ev e WHERE e.name = p.name AND e.version = p.version AND e.seq > p.seq AND e.stage <> 'Production') AS to_seq
  FROM ev p WHERE p.stage = 'Production'
)
SELECT p.name, p.seq, p.version, p.ts,
       CAST((SELECT max(q.version) FROM periods q WHERE q.name = p.name AND q.version <> p.version AND q.from_seq < p.seq
               AND (q.to_seq IS NULL OR q.to_seq > p.seq)) AS INTEGER) AS replaced
FROM ev p WHERE p.stage = 'Production'
