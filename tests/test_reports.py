"""Layout of the written text reports."""

from veracity.operators import correlation
from veracity.plans import reporting
from veracity.sources import reports


def _fmt(x):
    return "null" if x is None else "%.6f" % x


def test_correlation_report_grid(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    lines = [r.line for r in sorted(reporting.write_correlation_report(spark, tables_dir)
                                    .collect(), key=lambda r: r.line_no)]
    names = correlation.FEATURES
    assert len(lines) == 8 and lines[0] == "\t".join(["feature", *names])
    matrix = {(r.feature_a, r.feature_b): r.corr
              for r in reporting.correlation_matrix(spark, tables_dir).collect()}
    grid = [line.split("\t") for line in lines[1:]]
    for i, cells in enumerate(grid):
        assert cells[0] == names[i]
        for j, cell in enumerate(cells[1:]):
            assert cell == _fmt(matrix[(names[i], names[j])])
            assert cell == grid[j][i + 1]


def test_metrics_report_lines(spark):
    table = spark.createDataFrame(
        [("random_forest", 10, 0.5, None, 0.25, 0.75, 0.125),
         ("decision_tree", 10, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "model string, n bigint, accuracy double, f1 double, f1_weighted double, "
        "roc_auc double, pr_auc double")
    from veracity.session import scratch_path
    path = reports.write_metrics_report(table, scratch_path(spark, "report"))
    got = [r.line for r in sorted(reports.read_lines(spark, path).collect(),
                                  key=lambda r: r.line_no)]
    assert got == ["model\tn\taccuracy\tf1\tf1_weighted\troc_auc\tpr_auc",
                   "decision_tree\t10\t1.000000\t1.000000\t1.000000\t1.000000\t1.000000",
                   "random_forest\t10\t0.500000\tnull\t0.250000\t0.750000\t0.125000"]
