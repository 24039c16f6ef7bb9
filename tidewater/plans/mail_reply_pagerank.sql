-- Weighted PageRank over the reply graph (weight = reply count), 10 rounds, damping 0.85.
WITH a AS (SELECT message_id, reply_to, CASE WHEN strpos(sender, '<') > 0 THEN
    (CASE WHEN ends_with(string_split(sender, '<')[-1], '>')
          THEN left(string_split(sender, '<')[-1], length(string_split(sender, '<')[-1]) - 1)
          ELSE string_split(sender, '<')[-1] END)
  ELSE sender END AS address FROM mail_records),
graph_edges AS (
  SELECT r.address AS src, p.address AS dst, CAST(count(*) AS DOUBLE) AS weight
  FROM a r JOIN a p ON r.reply_to = p.message_id
  WHERE r.address NOT IN ('jira@example.org', 'git@git.example.org')
    AND p.address NOT IN ('jira@example.org', 'git@git.example.org')
  GROUP BY 1, 2
),
e AS (SELECT src, dst, sum(weight) AS w FROM graph_edges GROUP BY src, dst),
tot AS (SELECT src, sum(w) AS total FROM e GROUP BY src),
p AS (SELECT e.src, e.dst, e.w / tot.total AS p FROM e JOIN tot ON e.src = tot.src WHERE tot.total <> 0),
v AS (SELECT src AS id FROM graph_edges UNION SELECT dst FROM graph_edges),
nv AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM v),
vv AS (SELECT v.id, v.id IN (SELECT src FROM p) AS has_out FROM v),
r0 AS (SELECT id, has_out, 1.0 / (SELECT n FROM nv) AS rank FROM vv),
d1 AS (SELECT coalesce(sum(rank), 0) AS dang FROM r0 WHERE NOT has_out),
c1 AS (SELECT p.dst AS id, sum(r0.rank * p.p) AS incoming FROM r0 JOIN p ON r0.id = p.src GROUP BY p.dst),
r1 AS (SELECT r0.id, r0.has_out,
  0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(c1.incoming, 0) + (SELECT dang FROM d1) / (SELECT n FROM nv)) AS rank
  FROM r0 LEFT JOIN c1 ON r0.id = c1.id),
d2 AS (SELECT coalesce(sum(rank), 0) AS dang FROM r1 WHERE NOT has_out),
c2 AS (SELECT p.dst AS id, sum(r1.rank * p.p) AS incoming FROM r1 JOIN p ON r1.id = p.src GROUP BY p.dst),
r2 AS (SELECT r1.id, r1.has_out,
  0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(c2.incoming, 0) + (SELECT dang FROM d2) / (SELECT n FROM nv)) AS rank
  FROM r1 LEFT JOIN c2 ON r1.id = c2.id),
d3 AS (SELECT coalesce(sum(rank), 0) AS dang FROM r2 WHERE NOT has_out),
c3 AS (SELECT p.dst AS id, sum(r2.rank * p.p) AS incoming FROM r2 JOIN p ON r2.id = p.src GROUP BY p.dst),
r3 AS (SELECT r2.id, r2.has_out,
  0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(c3.incoming, 0) + (SELECT dang FROM d3) / (SELECT n FROM nv)) AS rank
  FROM r2 LEFT JOIN c3 ON r2.id = c3.id),
d4 AS (SELECT coalesce(sum(rank), 0) AS dang FROM r3 WHERE NOT has_out),
c4 AS (SELECT p.dst AS id, sum(r3.rank * p.p) AS incoming FROM r3 JOIN p ON r3.id = p.src GROUP BY p.dst),
r4 AS (SELECT r3.id, r3.has_out,
  0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(c4.incoming, 0) + (SELECT dang FROM d4) / (SELECT n FROM nv)) AS rank
  FROM r3 LEFT JOIN c4 ON r3.id = c4.id),
d5 AS (SELECT coalesce(sum(rank), 0) AS dang FROM r4 WHERE NOT has_out),
c5 AS (SELECT p.dst AS id, sum(r4.rank * p.p) AS incoming FROM r4 JOIN p ON r4.id = p.src GROUP BY p.dst),
r5 AS (SELECT r4.id, r4.has_out,
  0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(c5.incoming, 0) + (SELECT dang FROM d5) / (SELECT n FROM nv)) AS rank
  FROM r4 LEFT JOIN c5 ON r4.id = c5.id),
d6 AS (SELECT coalesce(sum(rank), 0) AS dang FROM r5 WHERE NOT has_out),
c6 AS (SELECT p.dst AS id, sum(r5.rank * p.p) AS incoming FROM r5 JOIN p ON r5.id = p.src GROUP BY p.dst),
r6 AS (SELECT r5.id, r5.has_out,
  0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(c6.incoming, 0) + (SELECT dang FROM d6) / (SELECT n FROM nv)) AS rank
  FROM r5 LEFT JOIN c6 ON r5.id = c6.id),
d7 AS (SELECT coalesce(sum(rank), 0) AS dang FROM r6 WHERE NOT has_out),
c7 AS (SELECT p.dst AS id, sum(r6.rank * p.p) AS incoming FROM r6 JOIN p ON r6.id = p.src GROUP BY p.dst),
r7 AS (SELECT r6.id, r6.has_out,
  0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(c7.incoming, 0) + (SELECT dang FROM d7) / (SELECT n FROM nv)) AS rank
  FROM r6 LEFT JOIN c7 ON r6.id = c7.id),
d8 AS (SELECT coalesce(sum(rank), 0) AS dang FROM r7 WHERE NOT has_out),
c8 AS (SELECT p.dst AS id, sum(r7.rank * p.p) AS incoming FROM r7 JOIN p ON r7.id = p.src GROUP BY p.dst),
r8 AS (SELECT r7.id, r7.has_out,
  0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(c8.incoming, 0) + (SELECT dang FROM d8) / (SELECT n FROM nv)) AS rank
  FROM r7 LEFT JOIN c8 ON r7.id = c8.id),
d9 AS (SELECT coalesce(sum(rank), 0) AS dang FROM r8 WHERE NOT has_out),
c9 AS (SELECT p.dst AS id, sum(r8.rank * p.p) AS incoming FROM r8 JOIN p ON r8.id = p.src GROUP BY p.dst),
r9 AS (SELECT r8.id, r8.has_out,
  0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(c9.incoming, 0) + (SELECT dang FROM d9) / (SELECT n FROM nv)) AS rank
  FROM r8 LEFT JOIN c9 ON r8.id = c9.id),
d10 AS (SELECT coalesce(sum(rank), 0) AS dang FROM r9 WHERE NOT has_out),
c10 AS (SELECT p.dst AS id, sum(r9.rank * p.p) AS incoming FROM r9 JOIN p ON r9.id = p.src GROUP BY p.dst),
r10 AS (SELECT r9.id, r9.has_out,
  0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(c10.incoming, 0) + (SELECT dang FROM d10) / (SELECT n FROM nv)) AS rank
  FROM r9 LEFT JOIN c10 ON r9.id = c10.id)
SELECT id, rank FROM r10
