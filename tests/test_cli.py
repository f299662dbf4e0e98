import json

from fixtures import PRODUCTS
from prodflow import cli
from prodflow.plans import catalog as C
from prodflow.session import work_dir


def test_command_line_flow(spark, tmp_path):
    exports = tmp_path / "exports"
    exports.mkdir()
    (exports / "a.json").write_text(json.dumps(PRODUCTS[:5], indent=2))
    (exports / "b.json").write_text(json.dumps(PRODUCTS[5:]))
    root = work_dir(spark, "cli")
    assert cli.main(["publish", "--exports", str(exports), "--stream_path", f"{root}/stream"]) == 0
    assert cli.main(["land", "--stream_path", f"{root}/stream", "--landing", f"{root}/landing", "--available_now"]) == 0
    assert cli.main(["crawl", "--raw_path", f"{root}/landing/raw", "--database", "cli_db", "--table", "raw"]) == 0
    assert spark.table("cli_db.raw").count() == 8
    C.register_raw_text_table(spark, "cli_db", "raw_lines", f"{root}/landing/raw")
    assert cli.main(["brand-report", "--database", "cli_db", "--table", "raw_lines",
                     "--output_path", f"{root}/by_brand", "--as_of", "2024-01-15"]) == 0
    assert cli.main(["opsys-report", "--database", "cli_db", "--table", "raw_lines",
                     "--output_path", f"{root}/by_opsys"]) == 0
    brand = {r.Company: r.total_modelos for r in spark.read.parquet(f"{root}/by_brand").collect()}
    assert brand == {"Borealis": 2, "Acme": 3, None: 1, "Cirrus": 1}
    assert spark.read.parquet(f"{root}/by_opsys").count() == 3
    assert cli.main(["sql", "--query", "SELECT count(*) FROM cli_db.raw_lines"]) == 0
