-- What the orphan classifier learns from, with the ping date that a naive guess would go by.
WITH @placed(archive_days)
SELECT id, max(place) > 1 AS is_orphan, max(thisping) AS thisping FROM placed GROUP BY id
