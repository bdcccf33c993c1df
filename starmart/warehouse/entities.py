"""Expected schemas of the source tables, using normalized column names."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

UNKNOWN = "Unknown"


@dataclass(frozen=True)
class Entity:
    """Schema definition for a table extracted from the order systems.

    ``types`` declares the columns the warehouse uses; sources may have more or fewer. ``aliases`` lists
    alternative source names for a column, and ``defaults`` provides values for columns missing from every source.
    If a ``required`` column is missing from every source, the rows are unusable and the table is treated as empty.
    """

    table: str
    key: tuple[str, ...]
    types: Mapping[str, str]
    aliases: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()


def _string_types(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


ORDERS = Entity(
    "orders",
    key=("orderid",),
    types={
        "orderid": "bigint",
        "employeeid": "bigint",
        **_string_types("customerid", "orderdate", "shippeddate"),
    },
)
# Orders extended with the columns used only by shipping reports.
SHIPMENTS = replace(
    ORDERS,
    types={**ORDERS.types, "shipperid": "bigint", "shippingfee": "decimal(19,4)"},
    aliases={"shipperid": ("shipvia",), "shippingfee": ("freight",)},
)
ORDER_LINES = Entity(
    "order_details",
    key=("orderid", "productid"),
    types={
        "orderid": "bigint",
        "productid": "bigint",
        "unitprice": "decimal(19,4)",
        "quantity": "decimal(10,2)",
        "discount": "decimal(5,4)",
    },
    required=("unitprice",),
)
CUSTOMERS = Entity(
    "customers",
    key=("customerid",),
    types=_string_types("customerid", "companyname", "city", "country", "region"),
    aliases={
        "customerid": ("id",),
        "companyname": ("company",),
        "country": ("countryregion", "country/region"),
        "region": ("stateprovince", "state/province"),
    },
    defaults=dict.fromkeys(("city", "country", "region"), UNKNOWN),
)
EMPLOYEES = Entity(
    "employees",
    key=("employeeid",),
    types={
        "employeeid": "bigint",
        **_string_types("firstname", "lastname", "title", "city", "country"),
    },
    aliases={
        "employeeid": ("id",),
        "title": ("jobtitle",),
        "country": ("countryregion", "country/region"),
    },
)
EMPLOYEE_TERRITORIES = Entity(
    "employeeterritories",
    key=("employeeid", "territoryid"),
    types={"employeeid": "bigint", "territoryid": "string"},
)
TERRITORIES = Entity(
    "territories",
    key=("territoryid",),
    types={
        **_string_types("territoryid", "territorydescription"),
        "regionid": "bigint",
    },
)
REGIONS = Entity(
    "region",
    key=("regionid",),
    types={"regionid": "bigint", "regiondescription": "string"},
)
PRODUCTS = Entity(
    "products",
    key=("productid",),
    types={
        "productid": "bigint",
        "listprice": "decimal(19,4)",
        **_string_types("productname", "category"),
    },
    aliases={
        "productid": ("id",),
        "listprice": ("unitprice",),
        "category": ("categoryid",),
    },
)

STAR_ENTITIES = (
    ORDERS,
    ORDER_LINES,
    CUSTOMERS,
    EMPLOYEES,
    EMPLOYEE_TERRITORIES,
    TERRITORIES,
    REGIONS,
)
