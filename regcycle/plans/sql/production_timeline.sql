-- Periods each version served as production.
WITH ev AS (SELECT DISTINCT ON (name, seq) * FROM model_events ORDER BY name, seq)
SELECT p.name, p.version, p.seq AS from_seq, p.ts AS from_ts,
       (SELECT arg_min(e.ts, e.seq) FROM ev e WHERE e.name = p.name AND e.version = p.version AND e.seq > p.seq
          AND e.stage <> 'Production') AS to_ts
FROM ev p WHERE p.stage = 'Production'
