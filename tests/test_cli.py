"""End-to-end tests that run CLI commands in sequence against a lake of synthetic files."""

import json

import pytest

from tallylake.cli import main
from tallylake.queries.catalog import QUERIES
from tallylake.sources.changelog import LOG_SCHEMA
from tests.compare import assert_same_rows
from tests.support import write_parquet_file, local, write_text_file


@pytest.fixture
def run(lake):
    return lambda command, *options: main(
        [command, lake.root, *options, "--prefix", lake.prefix]
    )


def test_builds_ledger_from_exports(lake, run):
    statement = "Data,Valor,Identificador,Descricao\n12/05/2024,-30,a,Pagamento de fatura\n13/05/2024,8,,Pix - Ana - 1"
    write_text_file(lake.folder("raw/banco"), "extrato/1/s.csv", statement)
    write_text_file(
        lake.folder("raw/banco"),
        "fatura/1/Fatura_2024-05-12.csv",
        "date,title,amount\n2024-04-20,Loja - 1/2,30",
    )
    run("ledger", "--run-id", "first")
    assert_same_rows(
        lake.read("gold.banco_ledger").select("entidade", "valor"), [("Loja", -30.0)]
    )

    run("land", "banco", "fatura", "--partition-by", "date")
    run("silver")
    run("gold", "--null-safe")
    assert_same_rows(
        lake.read("gold.banco_ledger").select("entidade", "valor"),
        [("Loja", -30.0), ("Ana ", 8.0)],
    )


def test_follow_updates_ledger_with_new_exports(lake, run):
    statement = (
        "Data,Valor,Identificador,Descricao\n12/05/2024,-31,a,Pagamento de fatura"
    )
    write_text_file(lake.folder("raw/banco"), "extrato/1/s.csv", statement)
    run("follow", "ledger")
    assert_same_rows(
        lake.read("gold.banco_ledger_streamed").select("valor"), [(-31.0,)]
    )
    write_text_file(
        lake.folder("raw/banco"),
        "fatura/1/Fatura_2024-05-12.csv",
        "date,title,amount\n2024-04-20,Loja,30",
    )
    run("follow", "ledger")
    assert_same_rows(
        lake.read("gold.banco_ledger_streamed").select("valor"), [(-30.0,)]
    )


def test_unknown_feed_requires_schema(lake, run):
    write_text_file(lake.folder("raw/shop/items"), "a.csv", "1")
    with pytest.raises(SystemExit, match="--schema"):
        run("land", "shop", "items")
    run("land", "shop", "items", "--schema", "id int", "--no-header", "--only-new")
    assert lake.read("bronze.shop_items_streamed").first().id == 1


def test_replicates_custom_table_in_all_three_modes(lake, run, tmp_path):
    column_types = {"sku": "long", "price": "decimal(6,2)", "written": "timestamp_ntz"}
    fields = [
        {"name": name, "type": data_type} for name, data_type in column_types.items()
    ]
    write_text_file(
        str(tmp_path),
        "bronze/erp_shop_items.json",
        json.dumps({"type": "struct", "fields": fields}),
    )
    write_parquet_file(
        f"{tmp_path}/source",
        "sku bigint, price double, written timestamp_ntz",
        [(1, 1.5, None), (2, 2.5, None)],
    )
    log_line = "table shop.items: UPDATE: sku[bigint]:2 price[numeric]:3"
    write_parquet_file(
        lake.folder("raw/erp/log"),
        LOG_SCHEMA,
        [(1, "0/1", 7, log_line), (2, "0/2", 7, "COMMIT 7")],
    )
    table_args = ["erp", "shop.items", "--key", "sku", "--schema-dir", str(tmp_path)]

    run("snapshot", *table_args, "--source", f"{tmp_path}/source")
    run("route", "erp")
    for _ in range(2):
        run("replicate", *table_args, "--time-column", "written")
    run("replicate", *table_args, "--in-source-order")
    run("replicate-log", *table_args)
    for table_name in ("bronze.erp_shop_items", "bronze.erp_shop_items_ordered"):
        assert_same_rows(
            lake.read(table_name).select("sku", "price"), [(1, 1.5), (2, 3)]
        )
    assert_same_rows(
        lake.read("bronze.erp_shop_items_logged").select("sku", "price"), [(2, 3)]
    )


def test_initializes_live_ledger_from_archive(lake, run, tiny_dir):
    run("refresh-ledger", f"{tiny_dir}/export_files.parquet")
    assert_same_rows(
        lake.read("gold.banco_ledger_live"),
        QUERIES["exports_to_ledger"](lake.spark, tiny_dir),
    )


def test_land_pages_extracts_lap_times(lake, run):
    laps = [
        {
            "number": "3",
            "Timings": [{"driverId": "ana", "position": "1", "time": "1:02.003"}],
        }
    ]
    race_table = {"season": "2020", "round": "1", "Races": [{"Laps": laps}]}
    page = {
        "MRData": {"series": "s", "offset": "0", "total": "1", "RaceTable": race_table}
    }
    write_text_file(
        lake.folder("raw/corridas"), "laps/1.json", json.dumps(page, indent=4)
    )
    run("land-pages")
    assert_same_rows(
        lake.read("silver.corridas_laps"), [("s", "2020", "1", 3, "ana", 1, 62_003)]
    )


def test_max_batch_bytes_requires_source_order(spark, lake, run):
    table_args = [
        "core",
        "financeiro.clientes",
        "--key",
        "cliente_id",
        "--max-batch-bytes",
        "1",
    ]
    write_parquet_file(
        lake.folder("raw/core/full_load/financeiro.clientes"),
        "cliente_id string",
        [("9",)],
    )
    for seq, operation in enumerate(["INSERT", "DELETE"]):
        cdc_rows = [(seq, "1", operation)]
        write_parquet_file(
            lake.folder("raw/core/cdc/financeiro.clientes"),
            "seq long, cliente_id string, operacao string",
            cdc_rows,
        )
    with pytest.raises(SystemExit, match="--in-source-order"):
        run("replicate", *table_args)
    run("replicate", *table_args, "--in-source-order")
    assert_same_rows(
        lake.read("bronze.core_financeiro_clientes_ordered").select("cliente_id"),
        [(9,)],
    )


def test_full_load_and_cdc_accept_multiple_tables(lake, run, tiny_dir, capsys):
    run(
        "full-load",
        "core",
        "customer=c_custkey",
        "orders=o_orderkey",
        "--source",
        f"{tiny_dir}/{{table}}.parquet",
    )
    assert_same_rows(
        lake.read("bronze.core_orders"),
        lake.spark.read.parquet(f"{tiny_dir}/orders.parquet"),
    )

    log_lines = [
        f"table financeiro.clientes: INSERT: cliente_id[bigint]:{key}" for key in (1, 2)
    ] + ["COMMIT 7"]
    write_parquet_file(
        lake.folder("raw/branch/log"),
        LOG_SCHEMA,
        [(seq, "0/1", 7, line) for seq, line in enumerate(log_lines)],
    )
    run(
        "route-and-replicate",
        "branch",
        "financeiro.clientes=cliente_id",
        "financeiro.movimentos_financeiros=id",
    )
    run("show", "bronze.branch_financeiro_clientes")
    assert capsys.readouterr().out.endswith("2 rows\n")


def test_lists_queries_writes_results_and_cleans_up(spark, tiny_dir, tmp_path, capsys):
    main(["list-queries"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    checkpoint_dir = local(spark.conf.get("spark.checkpoint.dir"))
    initial_state = set(checkpoint_dir.iterdir()), spark.sql("SHOW DATABASES").count()
    for query_name in ("layer_row_counts", "transfer_groups"):
        main(["query", query_name, tiny_dir, "--output", f"{tmp_path}/{query_name}"])
    assert spark.read.parquet(f"{tmp_path}/layer_row_counts").count() == 5
    assert (
        set(checkpoint_dir.iterdir()),
        spark.sql("SHOW DATABASES").count(),
    ) == initial_state
