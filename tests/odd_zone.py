"""Generate a small raw zone of edge cases: nulls, skewed and duplicate keys, 64-bit IDs and special characters.

All names, phone numbers and invalid dates are synthetic.
"""

import datetime
import random
from collections.abc import Callable, Collection
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_PRICE = pa.decimal128(19, 4)
_QUANTITY = pa.decimal128(10, 2)
_DISCOUNT = pa.decimal128(5, 4)
_BLANKS = ("", " ", "\t", "\N{NO-BREAK SPACE}")
_EDGE_CASE_STRINGS = (
    *_BLANKS,
    'say "hi", twice',
    "two\nlines",
    "a\r\nb",
    "\\",
    "#1",
    "\N{FULLWIDTH TILDE}",
    "\N{PEAR}",
)
_INVALID_DATES = (
    *_BLANKS,
    "sent",
    "2021-02-30",
    "9999-12-31",
    "1677-12-31",
    "31/31/2020",
    "2021-3-9",
    "0/5/2022",
)
_INVALID_TIMESTAMPS = (
    "2023-03-09 24:00:00",
    "2023-03-09 10:00",
    "2023-03-09 23:59:60",
    "2023-03-09T10:00:00Z",
)
_ISO_FORMATS = ("{:%Y-%m-%d}", " {:%Y-%m-%d} 02:30:00", "{:%Y-%m-%d}T23:59:59")
_DATE_FORMATS = (*_ISO_FORMATS, "{0.month}/{0.day}/{0.year}", "{:%d/%m/%Y}\n")

ColumnSpec = tuple[pa.DataType, Callable[[], object]]


def write_edge_case_zone(
    output_dir: Path, seed: int = 0, emptied: Collection[str] = ()
) -> Path:
    """Write all twelve datasets, each shuffled into two Parquet files. Datasets in ``emptied`` have no rows."""
    rng = random.Random(seed)
    for name, (num_rows, columns) in _tables(rng).items():
        rows = [
            {
                column: _generate_nullable(rng, generate)
                for column, (_, generate) in columns.items()
            }
            for _ in range(num_rows)
        ]
        fields = [(column, dtype) for column, (dtype, _) in columns.items()]
        if name == "access_products":
            rows = [
                {**row, "product_id": product_id} for product_id, row in enumerate(rows)
            ] * 2
        else:
            row_numbers = rng.sample(range(-(2**40), 2**62), len(rows))
            rows = [
                {**row, "row_no": row_no}
                for row, row_no in zip(rows, row_numbers, strict=True)
            ]
            fields.insert(0, ("row_no", pa.int64()))
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            table = pa.Table.from_pylist(
                [] if name in emptied else rows[part::2], pa.schema(fields)
            )
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return output_dir


def dataset_names() -> list[str]:
    """Return the names of the twelve datasets."""
    return list(_tables(random.Random()))


def _generate_nullable(rng: random.Random, generate: Callable[[], object]) -> object:
    return None if rng.random() < 0.07 else generate()


def _tables(rng: random.Random) -> dict[str, tuple[int, dict[str, ColumnSpec]]]:
    def choice_spec(dtype: pa.DataType, *values: object) -> ColumnSpec:
        return dtype, lambda: rng.choice(values)

    def skewed_id_spec(cardinality: int, start: int = 0) -> ColumnSpec:
        return pa.int64(), lambda: start + (
            0 if rng.random() < 1 / 3 else rng.randrange(cardinality)
        )

    def decimal_spec(dtype: pa.DataType, values: str) -> ColumnSpec:
        return choice_spec(dtype, *map(Decimal, values.split()))

    def string_spec(prefix: str, cardinality: int, *extra_values: str) -> ColumnSpec:
        def generate_string() -> str:
            value = f"{prefix}{rng.randrange(cardinality)}"
            padded = f"\N{IDEOGRAPHIC SPACE}{value} "
            return rng.choice(
                [value] * 5
                + [value.lower(), padded, rng.choice(_EDGE_CASE_STRINGS + extra_values)]
            )

        return pa.string(), generate_string

    def generate_date_string() -> str:
        day = datetime.date(
            rng.choice((2020, 2023, 2023, 2024)), 3, 1
        ) + datetime.timedelta(rng.randrange(200))
        formats = (
            _INVALID_DATES + _INVALID_TIMESTAMPS
            if rng.random() < 0.15
            else _DATE_FORMATS
        )
        return rng.choice(formats).format(day)

    def repeat_spec(spec: ColumnSpec, column_names: str) -> dict[str, ColumnSpec]:
        return dict.fromkeys(column_names.split(), spec)

    order = skewed_id_spec(150, 2**33)
    product = skewed_id_spec(25)
    employee = skewed_id_spec(20)
    region = skewed_id_spec(6)
    date = (pa.string(), generate_date_string)
    text = string_spec("Text", 3)
    city = string_spec("Città", 4)
    country = string_spec("Land", 3, "Unknown")
    customer = (
        pa.string(),
        lambda: rng.choice((string_spec("Key", 25), string_spec("", 30)))[1](),
    )
    company = string_spec(
        "Firm", 25, "Unknown Client", "x" * 256, "y" * 255 + " ", "\N{PEAR}" * 255
    )
    phone = (
        pa.string(),
        lambda: rng.choice(("555-01{:02}", "(555) 01{:02}", "55 01{:02}")).format(
            rng.randrange(40)
        ),
    )
    territory = string_spec("00", 30)
    territory_name = string_spec("Area", 8)
    name = string_spec("Name", 3)
    price = decimal_spec(_PRICE, "0 1.0001 2.5 2.5 3 3 4.1 999999.9999")
    quantity = decimal_spec(_QUANTITY, "-30 0 1 2 2 3 4.25 900")
    discount = decimal_spec(_DISCOUNT, "0 0 0 0.05 0.1 0.1 0.1 0.25 5")
    status = choice_spec(pa.int32(), 0, 1, 2)
    contact_columns = {
        "company": company,
        **repeat_spec(name, "last_name first_name"),
        **repeat_spec(text, "email_address job_title"),
        **repeat_spec(phone, "business_phone home_phone mobile_phone fax_number"),
        "address": text,
        "city": city,
        **repeat_spec(text, "state_province zip_postal_code"),
        "country_region": country,
        **repeat_spec(text, "web_page notes attachments"),
    }
    sql_orders = {"orderid": order, "customerid": customer, "employeeid": employee}
    sql_order_details = {
        "orderid": order,
        "productid": product,
        "unitprice": price,
        "quantity": quantity,
        "discount": discount,
    }
    sql_customers = {
        "customerid": customer,
        "companyname": company,
        **repeat_spec(text, "contactname contacttitle address"),
        "city": city,
        **repeat_spec(text, "region postalcode"),
        "country": country,
        **repeat_spec(phone, "phone fax"),
    }
    access_orders = {
        "order_id": order,
        "employee_id": employee,
        "customer_id": skewed_id_spec(30),
        **repeat_spec(date, "order_date shipped_date"),
        "shipper_id": skewed_id_spec(3),
        **repeat_spec(
            text,
            "ship_name ship_address ship_city ship_state_province ship_zip_postal_code ship_country_region",
        ),
        **repeat_spec(price, "shipping_fee taxes"),
        "payment_type": text,
        "paid_date": choice_spec(
            pa.date32(), datetime.date(2023, 5, 1), datetime.date(2024, 2, 29)
        ),
        "notes": text,
        "tax_rate": choice_spec(pa.float64(), 0.0, 0.07, 0.19, float("nan")),
        "tax_status": text,
        "status_id": status,
    }
    access_order_details = {
        "id": skewed_id_spec(1000),
        "order_id": order,
        "product_id": product,
        "quantity": quantity,
        "unit_price": price,
        "discount": decimal_spec(_DISCOUNT, "0.1"),
        "status_id": status,
        "date_allocated": choice_spec(pa.date32(), None),
        "purchase_order_id": choice_spec(pa.int64(), None),
        "inventory_id": skewed_id_spec(50),
    }
    return {
        "sql_orders": (200, sql_orders | repeat_spec(date, "orderdate shippeddate")),
        "sql_order_details": (700, sql_order_details),
        "sql_customers": (70, sql_customers),
        "sql_employees": (
            25,
            {
                "employeeid": employee,
                **repeat_spec(name, "firstname lastname title city country"),
            },
        ),
        "sql_employeeterritories": (
            60,
            {"employeeid": employee, "territoryid": territory},
        ),
        "sql_territories": (
            50,
            {
                "territoryid": territory,
                "territorydescription": territory_name,
                "regionid": region,
            },
        ),
        "sql_region": (
            10,
            {"regionid": region, "regiondescription": string_spec("Zone", 4)},
        ),
        "access_orders": (90, access_orders),
        "access_order_details": (250, access_order_details),
        "access_customers": (40, {"id": skewed_id_spec(30), **contact_columns}),
        "access_employees": (20, {"id": employee, **contact_columns}),
        "access_products": (
            20,
            {
                "product_id": product,
                "product_name": text,
                "list_price": price,
                "category": text,
            },
        ),
    }
