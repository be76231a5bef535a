"""Schemas and key definitions for the input tables and the star schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
AMOUNT = DecimalType(10, 2)
TOTAL_AMOUNT = DecimalType(20, 2)


def schema_of(base: Iterable[StructField] = (), /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of `base` if given."""
    return StructType(
        [*base, *(StructField(name, data_type) for name, data_type in columns.items())]
    )


PURCHASE_FIELDS = schema_of(
    nk_ota_localizer_id=TEXT,
    fk_contact=TEXT,
    date_purchase=TEXT,
    time_purchase=TEXT,
    place_origin_departure=TEXT,
    place_destination_departure=TEXT,
    place_origin_return=TEXT,
    place_destination_return=TEXT,
    fk_departure_ota_bus_company=TEXT,
    fk_return_ota_bus_company=TEXT,
    gmv_success=TEXT,
    total_tickets_quantity_success=TEXT,
)
RAW_PURCHASES = schema_of(PURCHASE_FIELDS, order_note=TEXT, received_on=DATE)
DELIVERED_PURCHASES = schema_of(PURCHASE_FIELDS, received_on=DATE)
QUARANTINED_PURCHASES = schema_of(DELIVERED_PURCHASES, reason=TEXT)

FACTS = schema_of(
    id_compra=TEXT,
    id_cliente=TEXT,
    id_localidade_ida_origem=TEXT,
    id_localidade_ida_destino=TEXT,
    id_viacao_ida=TEXT,
    id_localidade_retorno_origem=TEXT,
    id_localidade_retorno_destino=TEXT,
    id_viacao_retorno=TEXT,
    data_compra=DATE,
    hora_compra=TEXT,
    valor_total_passagem=AMOUNT,
    quantidade_passagens=INT,
)
CUSTOMERS = schema_of(
    id_cliente=TEXT,
    nome_cliente=TEXT,
    email_cliente=TEXT,
    data_cadastro=DATE,
    data_nascimento=DATE,
    genero=TEXT,
    telefone=TEXT,
    id_categoria=BIGINT,
)
LOCATIONS = schema_of(
    id_localidade=TEXT, nome_localidade=TEXT, cidade=TEXT, estado=TEXT, regiao=TEXT
)
CARRIERS = schema_of(id_viacao=TEXT, nome_viacao=TEXT)
TIERS = schema_of(id_categoria=BIGINT, nome_categoria=TEXT, descricao=TEXT)

TRAVEL_EXPORT = schema_of(
    row_seq=BIGINT,
    email_cliente=TEXT,
    data_compra=TEXT,
    hora_compra=TEXT,
    valor_total_passagem=TEXT,
    quantidade_passagens=TEXT,
    genero=TEXT,
    nome_categoria=TEXT,
    regiao_ida_origem=TEXT,
    regiao_ida_destino=TEXT,
    cidade_ida_origem=TEXT,
    cidade_ida_destino=TEXT,
    estado_ida_origem=TEXT,
    estado_ida_destino=TEXT,
    estado_retorno_origem=TEXT,
    estado_retorno_destino=TEXT,
    data_cadastro=TEXT,
)

STAR = {
    "fato_compra": FACTS,
    "dim_cliente": CUSTOMERS,
    "dim_localidade": LOCATIONS,
    "dim_viacao": CARRIERS,
    "dim_categoria_cliente": TIERS,
}
TABLES = {
    **STAR,
    "raw_purchases": RAW_PURCHASES,
    "travel_export": TRAVEL_EXPORT,
    "export_lines": schema_of(row_seq=BIGINT, file_name=TEXT, csv_line=TEXT),
    "customer_updates": StructType([StructField("row_seq", BIGINT), *CUSTOMERS]),
    "event_calendar": schema_of(
        row_seq=BIGINT, evento=TEXT, data_evento=TEXT, cidade=TEXT, estado=TEXT
    ),
    "estados": schema_of(row_seq=BIGINT, cod=BIGINT, sigla=TEXT),
    "municipios": schema_of(row_seq=BIGINT, nome=TEXT, cod_uf=BIGINT),
}

# Columns that may be missing from a delivery; they default to null.
OPTIONAL_COLUMNS = ("order_note", "received_on")

# Per table, maps column names to CSV headers where the two differ.
CSV_HEADERS = {
    "travel_export": {name: name.upper() for name in TRAVEL_EXPORT.names},
    "event_calendar": {
        "evento": "Evento",
        "data_evento": "Data",
        "cidade": "Cidade",
        "estado": "Estado",
    },
    "estados": {"cod": "COD", "sigla": "SIGLA"},
    "municipios": {"nome": "NOME", "cod_uf": "COD UF"},
}

PRIMARY_KEYS = {table: schema.names[0] for table, schema in STAR.items()}

# Per table, maps each foreign key to the dimension it references.
FOREIGN_KEYS = {
    "fato_compra": {
        "id_cliente": "dim_cliente",
        "id_localidade_ida_origem": "dim_localidade",
        "id_localidade_ida_destino": "dim_localidade",
        "id_localidade_retorno_origem": "dim_localidade",
        "id_localidade_retorno_destino": "dim_localidade",
        "id_viacao_ida": "dim_viacao",
        "id_viacao_retorno": "dim_viacao",
    },
    "dim_cliente": {"id_categoria": "dim_categoria_cliente"},
}
FACT_DIMENSIONS = ("dim_cliente", "dim_localidade", "dim_viacao")

# Maps each id field of the seller's extract to its fact table column.
KEY_FIELDS = {
    "fk_contact": "id_cliente",
    "place_origin_departure": "id_localidade_ida_origem",
    "place_destination_departure": "id_localidade_ida_destino",
    "place_origin_return": "id_localidade_retorno_origem",
    "place_destination_return": "id_localidade_retorno_destino",
    "fk_departure_ota_bus_company": "id_viacao_ida",
    "fk_return_ota_bus_company": "id_viacao_retorno",
}

# Maximum length in characters of each warehouse string column, and of the corresponding extract fields.
ID_WIDTH = 64
COLUMN_WIDTHS = {
    **{
        name: ID_WIDTH
        for schema in STAR.values()
        for name in schema.names
        if name.startswith("id_")
    },
    "hora_compra": 20,
    "nome_cliente": 150,
    "email_cliente": 150,
    "genero": 20,
    "telefone": 20,
    "nome_localidade": 200,
    "cidade": 150,
    "estado": 2,
    "regiao": 20,
    "nome_viacao": 200,
    "nome_categoria": 50,
    "descricao": 200,
}
FIELD_WIDTHS = {
    **dict.fromkeys(KEY_FIELDS, ID_WIDTH),
    "time_purchase": COLUMN_WIDTHS["hora_compra"],
}

STATE_COLUMNS = (
    "estado_ida_origem",
    "estado_ida_destino",
    "estado_retorno_origem",
    "estado_retorno_destino",
)

# The origin, destination and carrier columns of a fact's two legs, and their names after unpivoting.
LEGS = {
    "ida": ("id_localidade_ida_origem", "id_localidade_ida_destino", "id_viacao_ida"),
    "retorno": (
        "id_localidade_retorno_origem",
        "id_localidade_retorno_destino",
        "id_viacao_retorno",
    ),
}
LEG_COLUMNS = ("id_origem", "id_destino", "id_viacao")
