"""Small edge-case input tables with ties, duplicates, nulls, skewed keys and malformed text.

All data is synthetic, including the corrupt files and log lines. Values are drawn from short
lists so that a few hundred rows cover most of the possible combinations.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tallylake.sources import inputs
from tallylake.sources.registry import MOVEMENTS, SALES_TABLES, SourceTable
from tests.support import make_arrow_table

SCHEMAS = {
    **inputs.SCHEMAS,
    **{
        t.name: ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in t.schema())
        for t in SALES_TABLES
    },
}

NAN, INFINITY = float("nan"), float("inf")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

ACCOUNTS = [1] * 5 + [-3, 0, 2, 3, 4, 5, 6, 2**62]
AMOUNTS = [12.5, -12.5, 30.0, -30.0, 9.99] * 4 + [
    *(
        None,
        NAN,
        INFINITY,
        -INFINITY,
        0.0,
        -0.0,
        0.004,
        -0.005,
        0.125,
        -0.125,
        1.005,
        99_999_999.99,
        -1e8,
        1e300,
    ),
]
INVALID_DATES = [
    None,
    "",
    "31/02/2024",
    "1/2/2024",
    "2024-01-05",
    " 05/01/2024",
    "05/01/2024\n",
    "٠٥/٠١/٢٠٢٤",
]
DESCRIPTIONS = ["Pagamento de fatura"] * 2 + [
    *(
        None,
        "",
        "Tarifa",
        "pagamento de fatura",
        "Pagamento de fatura ",
        "Saque - 24h",
        "A - - B - C",
        " - ",
    ),
    *(
        "Valor enviado - Zoé Lima - Banco X ag 1",
        "Valor enviado - ZOÉ LIMA  - Banco X ag 1",
        "Compra - 😀\nLoja 9",
    ),
]
MERCHANTS = ["Padaria Central"] * 4 + [
    *(
        "PADARIA CENTRAL",
        " Padaria Central ",
        "Padaria Centrál",
        "Padaria Cntral",
        "Padaria Cntra",
        "Padaria 😀entral",
    ),
    *("Bar do Zé", "Bar do Z", "Bar do ", "Uber", "Ubor", "", "Pagamento recebido"),
]
TITLE_SUFFIXES = [""] * 12 + [
    " - 1/3",
    " - 2/3",
    " - 02/12",
    " - 4/3",
    " - 0/2",
    " - 1/100",
    " - x - 1/2",
    " - 1/3\n",
]
INTEGERS = ["1"] * 6 + [
    "2",
    "3",
    "4",
    "5",
    "6",
    " 2 ",
    "+3",
    "004",
    "-1",
    "2.0",
    "",
    "None",
    "\t2",
    "9" * 19,
]
DECIMALS = [
    "10",
    "10.00",
    "-3.5",
    " 7.125 ",
    "-0.005",
    "99999999.994",
    "99999999.995",
    ".5",
    "1e3",
    "NaN",
    "nan",
    "",
]
DATES = [
    "2025-01-31",
    "2025-02-01",
    " 2025-02-28 ",
    "2024-02-29",
    "1500-01-01",
    "2025-02-29",
    "2025-2-1",
    "None",
]
# These values target the New York DST transition on 2025-03-09, when clocks skip from 02:00 to 03:00.
TIMESTAMPS = [
    *(
        "2025-03-09 02:30:00",
        "2025-03-09 02:30:00.0",
        " 2025-03-09 01:59:59.999999",
        "2025-03-09 03:10:00.5",
    ),
    *(
        "2025-03-20 00:00:00",
        "1969-12-31 23:55:00.25",
        "2025-03-09T02:30:00",
        "2025-03-09 24:00:00",
        "NaT",
    ),
]
NAMES = ["Zoé Lima", "Zoe Lima", "Ana", "", "None", "nan", " Ana"]
OPERATIONS = ["INSERT", "UPDATE", "UPDATE", "DELETE"] * 4 + [None, "insert", "TRUNCATE"]
ARRIVAL_TIMES = [
    *(
        datetime(2025, 3, 2, 23, 59, 59),
        datetime(2025, 3, 3),
        datetime(2025, 3, 8),
        datetime(2025, 3, 9, 2, 40),
    ),
    *(
        datetime(2025, 3, 9, 3, 30),
        datetime(2025, 3, 9, 3, 30, 0, 1),
        datetime(2025, 3, 15),
    ),
]
EXTRACT_TIMES = [
    datetime(2025, 3, 2),
    datetime(2025, 3, 8),
    datetime(2025, 3, 9, 2, 45),
]


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def make_customer() -> tuple:
        return (
            choice(NAMES),
            choice(["Recife", "Recife", "Natal", "(unknown)", "None"]),
            choice(TIMESTAMPS),
        )

    def make_movement() -> tuple:
        return choice(DATES), choice(DECIMALS), choice(INTEGERS), choice(TIMESTAMPS)

    ids = ["1"] * 20 + [" 1", "01", "None", "", *map(str, range(2, 40))]
    return {
        "statement_rows": _generate_statement_rows(rng),
        "invoice_rows": _generate_invoice_rows(rng),
        "export_files": [_generate_export_file(rng, index) for index in range(60)],
        "merchant_labels": [
            (
                choice(ACCOUNTS),
                choice(MERCHANTS),
                choice(["food", "food", "rides", None]),
                _random_landing_time(rng),
            )
            for _ in range(40)
        ],
        # Only the latest snapshot has unparseable ids, so missing customers are unambiguous in the others.
        "customer_snapshots": [
            row
            for row in _snapshots(rng, INTEGERS, make_customer)
            if row[0] not in INTEGERS[-5:] or row[-1] == EXTRACT_TIMES[-1]
        ],
        "movement_snapshots": _snapshots(rng, ids, make_movement),
        "customer_changes": _changes(rng, INTEGERS, make_customer, 90),
        "movement_changes": _changes(rng, ids, make_movement, 200),
        "change_docs": [_generate_change_doc(rng, index) for index in range(50)]
        + _generate_movement_docs(Random(seed), ids),
        "change_log": change_log(rng),
        "api_pages": [_generate_api_page(rng, index) for index in range(60)],
        **{table.name: _generate_typed_rows(rng, table) for table in SALES_TABLES},
    }


def write(rows_by_table: dict[str, list[tuple]], output_dir: Path) -> str:
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def change_log(rng: Random, n_transactions: int = 70) -> list[tuple]:
    """Generate a transaction log over a dozen keys, including incomplete transactions and late redeliveries."""
    lines, pending_replays = [], []
    for xid in rng.sample(range(1000), n_transactions):
        messages = [
            f"BEGIN {xid}",
            *(_generate_log_line(rng) for _ in range(rng.choice([1, 2, 3, 9]))),
            f"COMMIT {xid}",
        ]
        transaction = [
            (f"0/{xid:X}{position // 2}", xid, message)
            for position, message in enumerate(messages)
        ]
        lines += transaction[: rng.choice([None, None, None, -1, 2])]
        if rng.random() < 0.4:
            pending_replays.append(transaction)
        if pending_replays and rng.random() < 0.3:
            lines += pending_replays.pop(rng.randrange(len(pending_replays)))
    return [
        (3 * index - 20, *line, ARRIVAL_TIMES[0]) for index, line in enumerate(lines)
    ]


def _random_date(rng: Random) -> date:
    return date(2023, 11, 30) + timedelta(
        rng.choice([0, 1, 30, 31, 61, 62, 91, 92, 122, 250, 340, 370])
    )


def _random_landing_time(rng: Random) -> datetime:
    return rng.choice(
        [
            datetime(2024, 3, 10, 2, 30),
            datetime(2024, 7, 1),
            datetime(2024, 10, 1),
            ARRIVAL_TIMES[0],
        ]
    )


def _generate_statement_rows(rng: Random) -> list[tuple]:
    choice = rng.choice
    entries = []
    for _ in range(250):
        entry_date = choice(
            [f"{_random_date(rng):%d/%m/%Y}"] * 5 + [choice(INVALID_DATES)]
        )
        entries.append(
            (
                choice(ACCOUNTS),
                entry_date,
                choice(AMOUNTS),
                choice([None, "", *"aaabcdefghA"]),
                choice(DESCRIPTIONS),
            )
        )
    for index in range(45):
        sender = rng.randrange(1, 22)
        for account, amount in (
            (sender, -5.0),
            (sender + choice([0, 1, 1, 1, -1]), choice([5.0] * 6 + [5.004, 6.0])),
        ):
            entries.append(
                (
                    account,
                    f"{_random_date(rng):%d/%m/%Y}",
                    amount,
                    f"t{index % 43}",
                    choice(DESCRIPTIONS),
                )
            )
    entries += rng.choices(entries, k=60) + [entries[0]] * 30
    return [
        (
            *entry,
            choice(["a.csv", "A.csv", "é.csv", "😀.csv", "ｚ.csv"]),
            _random_landing_time(rng),
        )
        for entry in entries
    ]


def _generate_invoice_filename(rng: Random) -> str:
    due_date = _random_date(rng)
    return rng.choice(
        [f"Fatura_{due_date}.csv"] * 5
        + [f"Fat 😀a_{due_date} (1).csv", "Fatura_2024-02-30.csv", "f.csv"]
    )


def _generate_invoice_rows(rng: Random) -> list[tuple]:
    choice = rng.choice
    rows = []
    for _ in range(700):
        title = choice([choice(MERCHANTS) + choice(TITLE_SUFFIXES)] * 20 + [None])
        entry_date = choice([_random_date(rng)] * 20 + [None])
        rows.append(
            (
                choice(ACCOUNTS[:9]),
                entry_date,
                title,
                choice(AMOUNTS),
                _generate_invoice_filename(rng),
                _random_landing_time(rng),
            )
        )
    return rows + rng.choices(rows, k=100) + [rows[0]] * 30


def _generate_export_file(rng: Random, index: int) -> tuple:
    choice = rng.choice
    amounts = [
        "1.5",
        "-20",
        "+3.25",
        "0",
        "NaN",
        '"4.5"',
        "",
        '""',
        " 1",
        "1.",
        "1e2",
        '"1,5"',
        "Infinity",
    ]
    descriptions = [
        "Pagamento de fatura",
        "Pagamento recebido",
        " a - b ",
        '"x, ""y"""',
        "",
        '""',
        "#1",
        "a\\",
        '"b\\"',
        "\t",
    ]
    feed = choice(["extrato", "fatura"] * 8 + ["outro"])

    def make_csv_line() -> str:
        if feed == "extrato":
            fields = [
                choice([f"{_random_date(rng):%d/%m/%Y}"] * 5 + ["", "x"]),
                choice(amounts),
                choice(["", *"abcdef"]),
            ]
        else:
            fields = [
                choice(
                    [str(_random_date(rng))] * 8
                    + ["", "2024-02-30", "2024-1-5", " 2024-01-05"]
                ),
                choice(descriptions),
            ]
        fields += [
            choice(descriptions if feed == "extrato" else amounts),
            "",
            "surplus",
        ]
        return choice(
            [",".join(fields[: choice([-2] * 8 + [1, -3, -1, None])])] * 10
            + ["", "  ", "\t", BYTE_ORDER_MARK]
        )

    header = (
        "Data,Valor,Identificador,Descricao"
        if feed == "extrato"
        else "date,title,amount"
    )
    first_line = choice(
        [header] * 8
        + [
            header.upper(),
            BYTE_ORDER_MARK + header,
            f"{header} ",
            "title,date,amount",
            "",
        ]
    )
    line_ending = choice(["\n", "\r\n"])
    content = line_ending.join(
        [first_line, *(make_csv_line() for _ in range(rng.randrange(12)))]
    ) + choice([line_ending, ""])
    path = f"raw/{index}/{_generate_invoice_filename(rng)}"
    return (
        path,
        choice(ACCOUNTS),
        feed,
        _random_landing_time(rng),
        choice([content] * 20 + ["", BYTE_ORDER_MARK]),
    )


def _snapshots(rng: Random, keys: list[str], make_values) -> list[tuple]:
    return [
        (key, *make_values(), extracted_at)
        for extracted_at in EXTRACT_TIMES
        for key in sorted(set(keys))
        if rng.random() < 0.5
    ]


def _changes(rng: Random, keys: list[str], make_values, count: int) -> list[tuple]:
    """Generate CDC rows with random nulls. Rows with a duplicate ``seq`` may have conflicting values."""
    deliveries = {}
    for _ in range(count):
        seq = rng.randrange(-5, 2 * count)
        landed_at = rng.choice(ARRIVAL_TIMES)
        row = [
            value if rng.random() < 0.93 else None
            for value in (rng.choice(keys), *make_values())
        ]
        deliveries[seq, landed_at] = (seq, *row, rng.choice(OPERATIONS), landed_at)
    rows = list(deliveries.values())
    return rows + rng.choices(rows, k=20)


def _generate_change_doc(rng: Random, index: int) -> tuple:
    names = [
        "id",
        "ID",
        "nome",
        "cidade",
        "valor",
        "operacao",
        "doc_path",
        "seq",
        "a.b",
        "x y`z",
        "",
        "Ação",
    ]
    values = [None, "", " 1 ", 'q"\\\n', "😀", "null", "{}"]
    fields = {name: rng.choice(values) for name in rng.sample(names, rng.randrange(6))}
    body = json.dumps(
        fields, indent=rng.choice([None, 4]), ensure_ascii=rng.random() < 0.5
    )
    malformed = [
        "",
        " ",
        body[:-1],
        body + body,
        f"{body},{body}",
        f"{body}]",
        f"[{body}]",
        "null",
        "7",
        "{'id': '1'}",
    ]
    table = rng.choice(["a.one", "a.one", "a.One", "_odd/name =%"])
    return (
        f"cdc/{index}.json",
        table,
        rng.choice([body, f" {body}\n", body, rng.choice(malformed)]),
    )


def _generate_movement_docs(rng: Random, ids: list[str]) -> list[tuple]:
    """Generate JSON changes with tied or unparseable capture times and missing or incorrectly cased fields."""
    choice = rng.choice
    capture_times = [
        "25-03-09-02-30-00-000000",
        "25-03-09-02-30-00-000001",
        "99-12-31-23-59-59-999999",
    ] * 3
    capture_times += [
        "25-02-29-00-00-00-000000",
        "25-03-09-02-30-00",
        "2025-03-09-02-30-00-000000",
    ]
    documents = []
    for index in range(70):
        values_by_field = {
            choice(["id"] * 9 + ["ID"]): ids,
            "valor": DECIMALS,
            "cliente_id": INTEGERS,
            "operacao": OPERATIONS,
        }
        body = json.dumps(
            {
                name: choice(values)
                for name, values in values_by_field.items()
                if rng.random() < 0.95
            }
        )
        documents.append(
            (
                f"cdc/{index}/{choice(capture_times)}.json",
                MOVEMENTS.name,
                choice([body] * 9 + [body[:-1]]),
            )
        )
    return documents


def _generate_typed_rows(rng: Random, table: SourceTable) -> list[tuple]:
    values_by_type = {
        "bigint": ACCOUNTS,
        "int": [0, -1, 7],
        "string": NAMES,
        "double": AMOUNTS,
        "timestamp_ntz": ARRIVAL_TIMES,
    }
    column_values = [
        [None, *values_by_type[field.dataType.simpleString()]]
        for field in table.schema()
    ]
    rows = [tuple(map(rng.choice, column_values)) for _ in range(120)]
    return rows + rows[:5]


def _generate_log_line(rng: Random) -> str:
    choice = rng.choice
    keys = ["1"] * 4 + [*map(str, range(2, 13)), "' 2 '", "-1", "null"]
    text_values = ["unchanged-toast-datum"] * 5 + [
        *(
            "null",
            "'null'",
            "''",
            "'it''s'",
            "'a\nb'",
            "'x[text]:1 new-tuple: y'",
            "'unchanged-toast-datum'",
            "a[]:b",
        ),
        f"'{rng.randrange(1000)}'",
    ]
    table, key_column, other_columns = choice(
        [
            (
                "financeiro.clientes",
                "cliente_id",
                ["nome", "cidade", "observacao", '"nome"'],
            )
        ]
        * 5
        + [("financeiro.movimentos_financeiros", "id", ['"Já ""Conferido"""'])] * 2
        + [
            (
                "Financeiro.clientes",
                "cliente_id",
                ["operacao", "xid", "Nome", "nome", '"a]: b."'],
            )
        ]
    )
    fields = [
        f"{key_column}[bigint]:{choice(keys)}",
        f"modificado_em[timestamp without time zone]:'{choice(TIMESTAMPS)}'",
    ]
    if key_column == "id":
        bool_value = choice(["true", "false", "t", "' true'", "unchanged-toast-datum"])
        bool_column = choice(["Já Conferido", "Já Conferido", "já conferido"])
        fields += [
            f"cliente_id[integer]:{choice(keys)}",
            f'"{bool_column}"[boolean]:{bool_value}',
        ]
    fields += [
        f"{name}[{choice(['text'] * 6 + ['text[]'])}]:{choice(text_values)}"
        for name in other_columns
        if rng.random() < 0.8
    ]
    row = " ".join(fields)
    key_update = (
        f"UPDATE: old-key: {key_column}[bigint]:{choice(keys)} new-tuple: {row}"
    )
    change = choice(
        [f"INSERT: {row}", f"UPDATE: {row}", key_update] * 4
        + [f"DELETE: {fields[0]}", f"MERGE: {row}"]
    )
    edge_cases = [
        "TRUNCATE: (no-flags)",
        "DELETE: (no-tuple-data)",
        f"{change} ",
        change.lower(),
        change[: len(change) // 2],
    ]
    return choice(
        [f"table {table}: {change}"] * 12
        + [f"table {table}: {choice(edge_cases)}"] * 2
        + ["message: table x"]
    )


def _generate_api_page(rng: Random, index: int) -> tuple:
    choice = rng.choice

    def sample_fields(**fields) -> dict:
        return {name: value for name, value in fields.items() if rng.random() < 0.95}

    def make_list(factory) -> list:
        return [factory() for _ in range(choice([0, 1, 2, 3]))]

    def make_record() -> dict:
        duration = choice(
            [
                "1:25.799",
                "123:00.001",
                "24.500",
                "1:60.000",
                "1:5.000",
                "1234:00.000",
                "",
                None,
            ]
        )
        return sample_fields(
            driverId=choice("abA"),
            position=choice(INTEGERS),
            time=duration,
            lap=choice(INTEGERS),
            duration=duration,
        )

    def make_race() -> dict:
        return sample_fields(
            Laps=make_list(
                lambda: sample_fields(
                    number=choice(INTEGERS), Timings=make_list(make_record)
                )
            ),
            PitStops=make_list(make_record),
        )

    counts = ["0", "1000", "1000", "2000", "2001", "0500", "4000"] * 4 + [
        0,
        "",
        "-1",
        "1234567890",
        None,
    ]
    race_table = sample_fields(
        season=choice(["2020", ""]),
        round="1",
        Races=make_list(make_race),
        extra={"a": [1]},
    )
    body = json.dumps(
        {
            "MRData": sample_fields(
                series="s",
                offset=choice(counts),
                total=choice(counts),
                RaceTable=race_table,
            )
        },
        indent=1,
    )
    body = choice(
        [body] * 20
        + [
            body[:-1],
            body + "}",
            f"[{body}]",
            "",
            '{"error": "slow down"}',
            '{"MRData": 1}',
        ]
    )
    return (
        f"api/page {index}.json",
        choice(["laps", "laps", "pitstops", "a/b", ""]),
        choice(ARRIVAL_TIMES[:2]),
        body,
    )
