"""Property-based tests comparing the cleanup rules with brute-force implementations."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daychain import schemas
from daychain.operators.lineage import head_records
from daychain.operators.orphans import orphan_reports
from tests.support import plain_days
from tests.support.builders import day_row, make_df, lineage_row
from tests.support.comparison import assert_same_rows

# Each example runs a Spark job, so use a small number of examples with many rows each.
HYPOTHESIS_SETTINGS = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

CHAINS = st.lists(st.text("ABC", min_size=1, max_size=5), min_size=60, max_size=120)
DAY_ROWS = st.lists(
    st.builds(
        day_row,
        report_id=st.sampled_from([f"r{n}" for n in range(50)]),
        checksum=st.sampled_from([f"day{n}" for n in range(40)]),
        thisping=st.none() | st.text(max_size=2),
        active_days=st.integers(1, 2),
        total_time=st.integers(-1, 1),
    ),
    min_size=60,
    max_size=120,
)


@HYPOTHESIS_SETTINGS
@given(chains=CHAINS, limit=st.integers(1, 4))
def test_heads_are_longest_chains_without_descendants(spark, chains, limit):
    chain_by_id = {f"r{n:03d}": chain for n, chain in enumerate(chains)}
    first_id_by_chain = {
        chain: report_id for report_id, chain in reversed(chain_by_id.items())
    }
    leaves_by_root = defaultdict(list)
    for chain, report_id in first_id_by_chain.items():
        if not any(other != chain and other.startswith(chain) for other in chains):
            leaves_by_root[chain[0]].append((-len(chain), report_id))
    expected = [
        (report_id,)
        for leaves in leaves_by_root.values()
        for _, report_id in sorted(leaves)[:limit]
    ]

    lineage_df = make_df(
        spark, schemas.LINEAGE, [lineage_row(*report) for report in chain_by_id.items()]
    )
    assert_same_rows(head_records(lineage_df, limit).select("id").collect(), expected)


@HYPOTHESIS_SETTINGS
@given(generated_rows=DAY_ROWS)
def test_orphans_are_reports_with_an_outranked_non_duplicate_row(spark, generated_rows):
    row_by_key = {(row["checksum"], row["id"]): row for row in generated_rows}
    key_counts = Counter((row["checksum"], row["id"]) for row in generated_rows)
    rows = [row_by_key[key] for key in key_counts.elements()]
    winners = {
        row["checksum"]: row["id"] for row in reversed(plain_days.sort_by_rank(rows))
    }
    expected = {
        (report_id,)
        for (checksum, report_id), n in key_counts.items()
        if n == 1 and winners[checksum] != report_id
    }

    orphans_df = orphan_reports(make_df(spark, schemas.DAYS, rows))
    assert set(orphans_df.select("id").collect()) == expected
