WITH RECURSIVE @candidates,
dated AS (
    SELECT id, checksum, this_code, try_strptime(this_code::VARCHAR, '%Y%m%d')::DATE AS sent,
           row_number() OVER (PARTITION BY checksum ORDER BY this_code, place) AS turn
    FROM candidates WHERE this_code BETWEEN 20130523 AND 99991231 AND sent IS NOT NULL
),
steps AS (
    SELECT a.checksum, a.turn, min(b.turn) AS next_turn
    FROM dated a JOIN dated b ON a.checksum = b.checksum AND b.sent >= a.sent + 7
    GROUP BY ALL
),
kept AS (
    SELECT *, 1 AS idx, NULL::INTEGER AS gap_days FROM dated WHERE turn = 1
    UNION ALL
    SELECT dated.*, kept.idx + 1, (dated.sent - kept.sent)::INTEGER
    FROM kept
    JOIN steps ON steps.checksum = kept.checksum AND steps.turn = kept.turn
    JOIN dated ON dated.checksum = kept.checksum AND dated.turn = steps.next_turn
)
SELECT id, checksum, this_code, idx, gap_days FROM kept
