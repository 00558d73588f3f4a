WITH RECURSIVE @ranked_holdings,
best AS (
    SELECT checksum, min(place) AS top, arg_min(id, place) AS best_id
    FROM holdings GROUP BY checksum
),
successors AS (
    SELECT id, arg_min(best_id, top) AS successor_id
    FROM holdings JOIN best USING (checksum) GROUP BY id
),
followed AS (
    SELECT id, successor_id, id AS final_id, 0 AS hops FROM successors WHERE id = successor_id
    UNION ALL
    SELECT s.id, s.successor_id, f.final_id, f.hops + 1
    FROM followed f JOIN successors s ON s.successor_id = f.id AND s.id <> f.id
)
SELECT * FROM followed
