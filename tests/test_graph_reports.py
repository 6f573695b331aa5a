"""Graph reports against plain-SQL statements of the same results, in DuckDB."""

import pytest

from tests.compare import assert_same, duckdb_over
from tests.conftest import scale_dir
from trigon.plans import graph_reports as gr

REPORTS = [
    ("out_degree", gr.OUT_DEGREE_SQL),
    ("out_degree_distinct", gr.OUT_DEGREE_DISTINCT_SQL),
    ("in_degree", gr.IN_DEGREE_SQL),
    ("degree", gr.DEGREE_SQL),
    ("degree_distribution", gr.DEGREE_DISTRIBUTION_SQL),
    ("out_degree_distribution", gr.OUT_DEGREE_DISTRIBUTION_SQL),
    ("top_out_degree", gr.TOP_OUT_DEGREE_SQL),
    ("undirected_edges", gr.UNDIRECTED_EDGES_SQL),
    ("undirected_edges_mutual", gr.UNDIRECTED_EDGES_MUTUAL_SQL),
    ("oriented_edges", gr.ORIENTED_EDGES_SQL),
    ("oriented_out_degree", gr.ORIENTED_OUT_DEGREE_SQL),
    ("virtual_edges", gr.VIRTUAL_EDGES_SQL),
    ("virtual_edges_by_id", gr.VIRTUAL_EDGES_BY_ID_SQL),
    ("common_neighbours", gr.COMMON_NEIGHBOURS_SQL),
    ("wedge_totals", gr.WEDGE_TOTALS_SQL),
    ("triangle_count", gr.TRIANGLE_COUNT_SQL),
    ("triangle_count_mutual", gr.TRIANGLE_COUNT_MUTUAL_SQL),
    ("triangles", gr.TRIANGLES_SQL),
    ("triangles_mutual", gr.TRIANGLES_MUTUAL_SQL),
    ("vertex_triangle_count", gr.VERTEX_TRIANGLE_COUNT_SQL),
    ("edge_triangle_support", gr.EDGE_TRIANGLE_SUPPORT_SQL),
    ("local_clustering", gr.LOCAL_CLUSTERING_SQL),
    ("average_clustering", gr.AVERAGE_CLUSTERING_SQL),
    ("global_transitivity", gr.GLOBAL_TRANSITIVITY_SQL),
    ("top_triangle_vertices", gr.TOP_TRIANGLE_VERTICES_SQL),
    ("triangle_count_as_of", gr.TRIANGLE_COUNT_AS_OF_SQL),
    ("name_triangle_count", gr.NAME_TRIANGLE_COUNT_SQL),
    ("name_triangle_count_mutual", gr.NAME_TRIANGLE_COUNT_MUTUAL_SQL),
    ("reciprocity", gr.RECIPROCITY_SQL),
    ("vertex_reciprocity", gr.VERTEX_RECIPROCITY_SQL),
    ("graph_summary", gr.GRAPH_SUMMARY_SQL),
    ("clustering_by_degree", gr.CLUSTERING_BY_DEGREE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, scale, name, sql):
    tables = scale_dir(scale)
    con = duckdb_over(tables)
    assert_same(getattr(gr, name)(spark, tables), con, sql)
