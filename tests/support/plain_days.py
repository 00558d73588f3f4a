"""Brute-force, pure-Python reference implementations of the rules for day rows."""

from collections import defaultdict


def sort_by_rank(rows: list[dict]) -> list[dict]:
    def rank_key(row: dict) -> tuple:
        ping = row["thisping"]
        return (
            ping is not None,
            ping or "",
            row["ndays_with_session_data"],
            row["total_time"],
        )

    return sorted(sorted(rows, key=lambda row: row["id"]), key=rank_key, reverse=True)


def checksums_by_report(rows: list[dict]) -> dict[str, set[str]]:
    """Map each report ID to its checksums, ordering reports by their highest-ranked row."""
    checksums = defaultdict(set)
    for row in sort_by_rank(rows):
        checksums[row["id"]].add(row["checksum"])
    return dict(checksums)


def orphan_ids(rows: list[dict]) -> set[str]:
    top_id_by_checksum = {
        row["checksum"]: row["id"] for row in reversed(sort_by_rank(rows))
    }
    return {
        row["id"] for row in rows if top_id_by_checksum[row["checksum"]] != row["id"]
    }


def keeper_verdicts(rows: list[dict]) -> list[tuple]:
    kept_reports, results = {}, []
    for report_id, checksums in checksums_by_report(rows).items():
        blocker_id = next(
            (
                kept_id
                for kept_id, kept_checksums in kept_reports.items()
                if kept_checksums & checksums
            ),
            None,
        )
        if blocker_id is None:
            kept_reports[report_id] = checksums
        results.append((report_id, blocker_id is None, blocker_id))
    return results


def link_counts(rows: list[dict]) -> dict[str, int]:
    ids_by_checksum = defaultdict(set)
    for row in rows:
        ids_by_checksum[row["checksum"]].add(row["id"])
    return {
        report_id: len(
            set().union(*(ids_by_checksum[checksum] for checksum in checksums))
        )
        - 1
        for report_id, checksums in checksums_by_report(rows).items()
    }
