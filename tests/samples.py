"""Sample order lines for tests. All customers, orders and corrupted values are synthetic."""

import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from returnscope.operators.conversion import convert_types
from returnscope.schema import CSV_NAMES, HISTORY_SCHEMA, NEW_LINES_SCHEMA

HEADER = ",".join(CSV_NAMES.values())

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
}
_DEFAULT_LINE = {
    "order_id": "order",
    "customer_id": "customer",
    "customer_state": "Ohio",
    "customer_birth_date": "1980-05-01",
    "order_date": "2020-01-10",
    "product_department": "Mens",
    "product_size": "M",
    "product_cost": 20,
    "discount_pct": 0.2,
    "purchase_price": 100.0,
    "returned": 0,
}
_EDGE_CASE_TEXTS = [
    "",
    " Youth",
    "mens",
    "L ",
    "Ｍ",
    "😀",
    'a,"b"',
    "x.`y`\\",
    "two\nlines",
    "NA",
    None,
]
_EDGE_CASE_DATES = [
    "2021-02-30",
    "31/12/2020",
    " 2020-01-10",
    "0000-01-01",
    "2099-01-01",
    "",
    None,
]
_EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, -3.5, 0.0, 1.0, 150.0, None]


def to_arrow(rows: list[dict], schema: str) -> pa.Table:
    """Convert rows to an Arrow table using a flat Spark DDL schema."""
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_table(rows: list[dict], schema: str, path: Path) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(rows, schema), path)


def make_lines(**columns: list) -> list[dict]:
    """Build order lines with ascending ids, overriding the defaults with the given columns."""
    overrides = [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]
    return [
        {"id": f"line-{n:03d}", **_DEFAULT_LINE, **override}
        for n, override in enumerate(overrides)
    ]


def make_raw_lines(spark: SparkSession, **columns: list) -> DataFrame:
    """Return the rows of ``make_lines`` as a DataFrame with the raw source schema."""
    return spark.createDataFrame(to_arrow(make_lines(**columns), HISTORY_SCHEMA))


def make_typed_lines(spark: SparkSession, **columns: list) -> DataFrame:
    """Return the rows of ``make_lines`` as a DataFrame after type conversion."""
    return convert_types(make_raw_lines(spark, **columns))


def make_skewed_lines(count: int, seed: int, prefix: str = "line") -> list[dict]:
    """Generate dirty order lines skewed towards a guest account, one date and one order."""
    rng = random.Random(seed)

    def maybe_edge_case(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    lines = []
    for number in rng.sample(range(10 * count), count):
        customer = (
            "guest" if rng.random() < 0.4 else f"customer-{rng.randrange(count // 8)}"
        )
        day = date(2021, 7, 5) + timedelta(rng.choice([0, 23 * rng.randrange(-30, 30)]))
        date_str = rng.choice([str(day), f"{day.month}/{day.day}/{day.year}"])
        line = {
            "id": f"{prefix}-{number}",
            "order_id": maybe_edge_case(
                rng.choice(["bulk", f"order-{rng.randrange(count)}"]), [None]
            ),
            "customer_id": maybe_edge_case(customer, [None, None, "", "Guest"]),
            "customer_state": maybe_edge_case(
                rng.choice(["Ohio", "New York", "Texas"]), _EDGE_CASE_TEXTS
            ),
            "customer_birth_date": maybe_edge_case(
                f"{rng.randrange(1952, 2004, 4)}-02-29", _EDGE_CASE_DATES
            ),
            "order_date": maybe_edge_case(date_str, _EDGE_CASE_DATES),
            "product_department": maybe_edge_case(
                rng.choice(["Mens", "Womens", "Youth"]), _EDGE_CASE_TEXTS
            ),
            "product_size": maybe_edge_case(
                rng.choice(["S", "M", "L", "~"]), _EDGE_CASE_TEXTS
            ),
            "product_cost": maybe_edge_case(rng.randrange(5, 70), [-4, 55, 900, None]),
            "discount_pct": maybe_edge_case(
                rng.randrange(40) / 100, _EDGE_CASE_NUMBERS
            ),
            "purchase_price": maybe_edge_case(
                rng.randrange(80, 500) / 4, _EDGE_CASE_NUMBERS
            ),
            "returned": maybe_edge_case(int(rng.random() < 0.35), [None]),
        }
        lines += [line] * maybe_edge_case(1, [2, 3])
    rng.shuffle(lines)
    return lines


def make_predictable_lines(
    count: int, seed: int, effect_size: float = 1.0
) -> list[dict]:
    """Generate clean lines whose return rate rises with price, unless ``effect_size`` is 0."""
    rng = random.Random(seed)
    lines = []
    for index in range(count):
        price = rng.uniform(10, 130)
        department = rng.choice(["Mens", "Womens", "Youth"])
        log_odds = -0.6 + effect_size * (
            (price - 70) / 20 - 1.5 * (department == "Youth")
        )
        lines.append(
            {
                **_DEFAULT_LINE,
                "id": f"line-{seed}-{index}",
                "order_id": f"order-{seed}-{index // 3}",
                "customer_id": f"customer-{rng.randrange(count // 10)}",
                "order_date": str(date(2020, 1, 1) + timedelta(rng.randrange(1400))),
                "product_department": department,
                "product_size": rng.choice("SML"),
                "discount_pct": round(rng.uniform(0, 0.3), 4),
                "purchase_price": round(price, 2),
                "returned": int(rng.random() < 1 / (1 + math.exp(-log_odds))),
            }
        )
    return lines


def write_predictable_tables(output_dir: Path) -> None:
    """Write train and test tables with most rows from ``make_predictable_lines``."""
    history = make_predictable_lines(2_000, seed=1) + make_skewed_lines(40, seed=1)
    write_table(history, HISTORY_SCHEMA, output_dir / "train_lines.parquet")
    new_lines = make_predictable_lines(200, seed=2) + make_skewed_lines(
        40, seed=2, prefix="new"
    )
    write_table(new_lines, NEW_LINES_SCHEMA, output_dir / "test_lines.parquet")


def make_malformed_csv_exports() -> dict[str, list[str]]:
    """Return CSV lines by file name, covering each relevant kind of malformed input."""
    record = "a,o1,c1,Ohio,1980-05-01,1/10/2020,Mens,L,20,0.1,50,0"
    quoted_record = 'b,o1,"",NA,"N/A",,"x,""y""", L,1.2e1,.5,+3,1.0'
    return {
        "blank.csv": ["", "   "],
        "header_only.csv": [HEADER],
        "good.csv": ["", HEADER, record, " ", record, quoted_record],
        "dirty.csv": [
            HEADER,
            HEADER,
            "c,o2",
            "d,null,nan,NULL,2021-02-30,2099-01-01,NaN,~,-5,150,$41.50,yes",
            "e,o3,c3,Ohio,,,Mens,L,1e999,15%, 5,2",
            record + ",",
            'f,"open',
            'g,in"side',
            'h,"closed"early',
        ],
        "indexed.csv": [
            ',"OrderID",ID,ID,Extra,PurchasePrice',
            "0,o4,i,j,k,7",
            "1,,,,,1d",
        ],
        "broken_header.csv": ['ID,"OrderID', "l,o5"],
    }


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all six tables. The training table has one row heavily duplicated across files."""
    rng = random.Random(0)
    history = make_skewed_lines(400, seed=1)
    history += [next(line for line in history if line["customer_id"] == "guest")] * 120
    rng.shuffle(history)
    for part in range(3):
        path = output_dir / f"train_lines.parquet/{part}.parquet"
        write_table(history[part::3], HISTORY_SCHEMA, path)

    unseen_category_lines = make_lines(
        customer_state=["Guam"], product_department=["Home"], product_size=["3XL"]
    )
    new_lines = (
        make_skewed_lines(120, seed=2, prefix="new")
        + history[:5]
        + unseen_category_lines
    )
    write_table(new_lines, NEW_LINES_SCHEMA, output_dir / "test_lines.parquet")

    csv_rows = [
        {"file_name": name, "line_no": line_no, "dataset": "train", "line_text": line}
        for name, lines in make_malformed_csv_exports().items()
        for line_no, line in enumerate(lines, start=1)
    ]
    schema = "file_name string, line_no bigint, dataset string, line_text string"
    write_table(csv_rows[::-1], schema, output_dir / "csv_lines.parquet")

    predictions = [
        {
            "id": f"line-{rng.randrange(250)}",
            "order_id": rng.choice(
                [None, "bulk", *[f"order-{rng.randrange(200)}"] * 6]
            ),
            "indicator": float(rng.random() < 0.2),
            "constant": 0.1,
            "absent": None,
            "scaled_msrp": rng.choice([*[rng.gauss(0, 1)] * 30, *_EDGE_CASE_NUMBERS]),
            "return_probability": rng.choice(
                [*[rng.randrange(20) / 20] * 9, None, math.nan]
            ),
            "prediction": rng.randrange(2),
        }
        for _ in range(300)
    ]
    schema = (
        "id string, order_id string, indicator double, constant double, absent double, "
        "scaled_msrp double, return_probability double, prediction int"
    )
    write_table(
        predictions + predictions[:20], schema, output_dir / "scored_lines.parquet"
    )

    dates = [
        "3/4/2020",
        "2024/02/29",
        "2024-12-31 23:59:59",
        "2024-03-10T02:30:00",
        "2024/2/9",
    ]
    dates += [
        "2024-01-01 24:00:00",
        "2024-01-01T1:00:00",
        "30/2/2024",
        "2024-01-01\n",
        *_EDGE_CASE_DATES,
    ]
    predicted_lines = [
        {
            **line,
            "id": index,
            "order_id": index // 3,
            "order_date": rng.choice([line["order_date"], rng.choice(dates)]),
            "promo_code": rng.choice(["SALE", f"voucher-{index}", "NULL", None]),
            "prediction": rng.randrange(2),
        }
        for index, line in enumerate(history)
    ]
    schema = (
        "id bigint, order_id bigint, customer_state string, order_date string, "
        "product_department string, product_size string, promo_code string, prediction int"
    )
    write_table(predicted_lines, schema, output_dir / "predicted_lines.parquet")

    scorers = {
        "fine": rng.random,
        "Fine": lambda: rng.choice([0.0, 0.2, 0.5, 1.0, None, math.nan]),
        "flat": lambda: 0.5,
    }
    scores = [
        {
            "id": f"line-{index}",
            "model_name": name,
            "fold": index % 3,
            "returned": 0 if index % 3 == 2 else rng.choice([0, 0, 1, None]),
            "score": scorer(),
        }
        for name, scorer in scorers.items()
        for index in range(150)
    ]
    scores.append(
        {"id": "line-0", "model_name": "lonely", "fold": 0, "returned": 1, "score": 0.9}
    )
    schema = "id string, model_name string, fold int, returned int, score double"
    write_table(scores + scores[::7], schema, output_dir / "fold_scores.parquet")
