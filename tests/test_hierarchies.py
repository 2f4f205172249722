from lumbung import staff
from tests.support import brute_force
from tests.support.comparison import query, collect_sorted


def test_reporting_chains_match_brute_force_traversal(spark, any_data):
    supervisor_edges = query(
        any_data, "SELECT person_id, atasan_id FROM ride_person WHERE peran = 'driver'"
    )
    expected = sorted(brute_force.resolve_parent_chains(dict(supervisor_edges)))
    assert (
        expected and collect_sorted(staff.reporting_chain(spark, any_data)) == expected
    )
