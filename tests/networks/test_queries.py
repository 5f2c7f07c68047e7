import pytest

from tests import brute_force
from tests.support import assert_matches_sql, collect_sorted_rows, sql_rows
from tripmill.plans.networks import queries, sql


def test_flow_rank_matches_power_iteration(spark, data_dir):
    zones = dict(sql_rows("SELECT locationid, zone FROM taxi_zone_lookup", data_dir))
    weights = {
        (src, dst): trips for src, dst, trips in sql_rows(sql.ZONE_FLOWS, data_dir)
    }
    scores = brute_force.pagerank(list(zones), weights)

    def count_trips(zone, endpoint_index):
        return sum(
            trips for edge, trips in weights.items() if edge[endpoint_index] == zone
        )

    assert collect_sorted_rows(queries.zone_flow_rank(spark, data_dir)) == [
        (
            zone,
            name,
            pytest.approx(scores[zone], rel=1e-9),
            count_trips(zone, 1),
            count_trips(zone, 0),
        )
        for zone, name in sorted(zones.items())
    ]


def test_fastest_paths_match_brute_force_shortest_paths(spark, data_dir):
    edge_costs = {
        (src, dst): seconds
        for src, dst, seconds in sql_rows(sql.MEDIAN_ROUTE_SECONDS, data_dir)
    }
    assert collect_sorted_rows(queries.zone_fastest_paths(spark, data_dir)) == [
        (*path, edge_costs.get(path[:2]))
        for path in brute_force.shortest_paths(edge_costs)
    ]


def test_affiliation_groups_match_reference_sql(spark, data_dir):
    groups_df = queries.base_affiliation_groups(spark, data_dir)
    assert_matches_sql(groups_df, sql.AFFILIATION_GROUPS, data_dir)
