"""Warehouse table definitions: raw extracts, cleaned tables and the star schema."""

from starmart.sources.tables import Table, schema_of

INGESTION = "ingestion"
TRANSFORMATION = "transformation"
CURATED = "curated"
QUARANTINE = "quarantine"

RAW_CUSTOMERS = Table(
    INGESTION,
    "crm_cust_info",
    schema_of(
        cst_id="bigint",
        cst_key="string",
        cst_firstname="string",
        cst_lastname="string",
        cst_marital_status="string",
        cst_gndr="string",
        cst_create_date="date",
    ),
)
RAW_PRODUCTS = Table(
    INGESTION,
    "crm_prd_info",
    schema_of(
        prd_id="bigint",
        prd_key="string",
        prd_nm="string",
        prd_cost="int",
        prd_line="string",
        prd_start_dt="date",
        prd_end_dt="date",
    ),
)
RAW_SALES = Table(
    INGESTION,
    "crm_sales_details",
    schema_of(
        sls_ord_num="string",
        sls_prd_key="string",
        sls_cust_id="bigint",
        sls_order_dt="int",
        sls_ship_dt="int",
        sls_due_dt="int",
        sls_sales="money",
        sls_quantity="int",
        sls_price="money",
    ),
)
RAW_DEMOGRAPHICS = Table(
    INGESTION, "erp_cust_az12", schema_of(cid="string", bdate="date", gen="string")
)
RAW_LOCATIONS = Table(
    INGESTION, "erp_loc_a101", schema_of(cid="string", cntry="string")
)
RAW_CATEGORIES = Table(
    INGESTION,
    "erp_px_cat_g1v2",
    schema_of(id="string", cat="string", subcat="string", maintenance="string"),
)
ORDER_DATE_FIXES = Table(
    INGESTION,
    "order_date_fixes",
    schema_of(sls_ord_num="string", new_order_dt="int"),
    primary_key=("sls_ord_num",),
)

# Daily incremental feeds for three of the raw tables.
DAILY_TABLES = {
    table: Table(INGESTION, name, schema_of(*table.schema, arrival_date="date"))
    for table, name in (
        (RAW_CUSTOMERS, "daily_customers"),
        (RAW_PRODUCTS, "daily_products"),
        (RAW_SALES, "daily_sales"),
    )
}

CLEAN_CUSTOMERS = RAW_CUSTOMERS.in_layer(TRANSFORMATION)
CLEAN_PRODUCTS = Table(
    TRANSFORMATION,
    "crm_prd_info",
    schema_of(
        prd_id="bigint",
        prd_key="string",
        prd_subcategory="string",
        prd_nm="string",
        prd_cost="money",
        prd_line="string",
        prd_start_dt="date",
        prd_end_dt="date",
    ),
)
CLEAN_SALES = RAW_SALES.in_layer(TRANSFORMATION)
CLEAN_DEMOGRAPHICS = RAW_DEMOGRAPHICS.in_layer(TRANSFORMATION)
CLEAN_LOCATIONS = RAW_LOCATIONS.in_layer(TRANSFORMATION)
CLEAN_CATEGORIES = RAW_CATEGORIES.in_layer(TRANSFORMATION)

DIM_CUSTOMERS = Table(
    CURATED,
    "dim_customers",
    schema_of(
        customer_key="bigint",
        customer_id="bigint",
        customer_number="string",
        first_name="string",
        last_name="string",
        country="string",
        marital_status="string",
        gender="string",
        birthdate="date",
        create_date="date",
    ),
    primary_key=("customer_key",),
)
DIM_PRODUCTS = Table(
    CURATED,
    "dim_products",
    schema_of(
        product_key="bigint",
        product_number="string",
        product_name="string",
        category_id="string",
        category="string",
        subcategory="string",
        maintenance="string",
        cost="money",
        product_line="string",
        start_date="date",
        end_date="date",
    ),
    primary_key=("product_key",),
)
FACT_SALES = Table(
    CURATED,
    "fact_sales",
    schema_of(
        sales_key="bigint",
        order_number="string",
        product_key="bigint",
        customer_key="bigint",
        order_date="date",
        shipping_date="date",
        due_date="date",
        sales_amount="money",
        quantity="int",
        price="money",
    ),
    primary_key=("sales_key",),
    parents=(DIM_CUSTOMERS, DIM_PRODUCTS),
    partition_by="coalesce(year(order_date) * 100 + month(order_date), 0)",
)
UNRESOLVED_SALES = Table(
    CURATED,
    "unresolved_sales",
    schema_of(*CLEAN_SALES.schema, customer_problem="string", product_problem="string"),
)

RAW_TABLES = (
    RAW_CUSTOMERS,
    RAW_PRODUCTS,
    RAW_SALES,
    RAW_DEMOGRAPHICS,
    RAW_LOCATIONS,
    RAW_CATEGORIES,
)
CLEAN_TABLES = (
    CLEAN_CUSTOMERS,
    CLEAN_PRODUCTS,
    CLEAN_SALES,
    CLEAN_DEMOGRAPHICS,
    CLEAN_LOCATIONS,
    CLEAN_CATEGORIES,
)
STAR_TABLES = (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES)
LAYERS = {INGESTION: RAW_TABLES, TRANSFORMATION: CLEAN_TABLES, CURATED: STAR_TABLES}
WAREHOUSE_TABLES = (*RAW_TABLES, *CLEAN_TABLES, *STAR_TABLES, UNRESOLVED_SALES)

# Per-column overrides of the default maximum string length.
TEXT_LIMITS = {"product_name": 100}


def raw_table(name: str) -> Table:
    """Look up a raw table by name."""
    for table in RAW_TABLES:
        if table.name == name:
            return table
    raise LookupError(
        f"no raw table {name!r}; there are {[table.name for table in RAW_TABLES]}"
    )
