"""The SQL column types under which warehouse tables are declared."""

from pyspark.sql.types import DataType, StringType, StructType

from starmart.warehouse.star import Table

MAX_TEXT_LENGTH = 255


def sql_type(kind: DataType) -> str:
    """Text is ``VARCHAR(255)``. Every other type keeps its width, so that no id or amount is cut."""
    return (
        f"VARCHAR({MAX_TEXT_LENGTH})"
        if isinstance(kind, StringType)
        else kind.simpleString().upper()
    )


def create_table_statement(table: Table, schema: StructType) -> str:
    """Standard SQL that creates the table with its primary key, for databases that load the CSV copy."""
    columns = [f"{field.name} {sql_type(field.dataType)}" for field in schema]
    body = ",\n".join(
        f"    {line}" for line in [*columns, f"PRIMARY KEY ({table.primary_key})"]
    )
    return f"CREATE TABLE {table.name} (\n{body}\n);\n"
