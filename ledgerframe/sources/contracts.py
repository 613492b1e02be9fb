"""Column contracts: the declared schema of each delivered file or table.

A contract lists, per column, the header as written in the source file, the
target name, the type and an optional description.  ``schema()`` gives the
Spark ``StructType`` with the header and description in each field's metadata.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType, _parse_datatype_string


@dataclass(frozen=True)
class Column:
    header: str
    name: str
    type: str
    description: str | None = None


@dataclass(frozen=True)
class Contract:
    table: str
    columns: tuple[Column, ...]
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    description: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def headers(self) -> list[str]:
        return [c.header for c in self.columns]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def schema(self) -> StructType:
        fields = []
        for c in self.columns:
            meta = {"source_header": c.header}
            if c.description:
                meta["comment"] = c.description
            fields.append(StructField(c.name, _parse_datatype_string(c.type), True, meta))
        return StructType(fields)


PROGRESS = Contract(
    table="construction_progress",
    description="Monthly construction-progress workbook rows, one per project line.",
    columns=(
        Column("物件番号", "property_number", "string", "Project number (Pnn-nnnnnnn)"),
        Column("得意先名", "customer_name", "string", "Customer name as written"),
        Column("契約日", "contract_date", "date", "Contract date"),
        Column("契約金額", "contract_amount", "bigint", "Contract amount in yen"),
        Column("完成率", "completion_rate", "decimal(38,9)", "Completion rate as a fraction"),
        Column("備考", "note", "string"),
    ),
    keys=("sheet_path", "row_no"),
    partition_by=("source_folder",),
)

INVENTORY_ADVANCE = Contract(
    table="inventory_advance",
    description="Hand-kept inventory gains and advances per branch office and month.",
    columns=(
        Column("計上月", "month", "date", "Posting month"),
        Column("支店", "branch", "string", "Branch"),
        Column("営業所", "office", "string", "Office name"),
        Column("区分", "category", "string", "Category"),
        Column("受注残", "order_backlog", "bigint", "Order backlog in yen"),
        Column("在庫損益", "inventory_gain", "bigint", "Inventory gain or loss in yen"),
        Column("前受金", "advances", "bigint", "Advances received in yen"),
        Column("入力状況", "input_status", "string", "Entry status"),
        Column("作成日時", "created_at", "timestamp", "Created at (UTC)"),
        Column("更新日時", "updated_at", "timestamp", "Updated at (UTC)"),
    ),
    keys=("source_sheet", "row_no"),
)

EXTERNAL_UNIT = Contract(
    table="external_unit_sales",
    description="Hand-kept monthly sales of the external unit.",
    columns=(
        Column("計上月", "month", "date", "Posting month"),
        Column("支店", "branch", "string", "Branch"),
        Column("営業所", "office", "string", "Unit name"),
        Column("売上高", "sales", "bigint", "Sales in yen"),
        Column("粗利", "gross_profit", "bigint", "Gross profit in yen"),
        Column("入力状況", "input_status", "string", "Entry status"),
    ),
    keys=("row_no",),
)

# Staged tables with a registered contract, by table name.
REGISTRY = {c.table: c for c in (PROGRESS, INVENTORY_ADVANCE, EXTERNAL_UNIT)}

# Descriptions of the delivered source tables; a column not listed keeps the description it has.
TABLE_DESCRIPTIONS = {
    "customer_sales": (
        "Monthly targets, actuals and prior-year figures per office, department, staff member and customer.",
        {
            "sales_accounting_period": "Business month (first day)",
            "branch_code": "Office code; its tens digit is the branch",
            "customer_consolidated_code": "Group parent customer, may equal the customer",
            "sales_actual": "Actual sales in yen",
            "gross_profit_actual": "Actual gross profit in yen",
            "source_folder": "Monthly batch (yyyymm) that delivered the row",
        },
    ),
    "staff_sales": (
        "Monthly targets, actuals and prior-year figures per staff member and product division.",
        {"division_code": "Product division", "source_folder": "Monthly batch (yyyymm) that delivered the row"},
    ),
    "ledger_entries": (
        "Non-operating income and loss ledger lines.",
        {
            "accounting_month": "Accounting month; statement lines are dated by it",
            "description_comment": "Memo; rebates are told by keyword",
            "amount": "Signed amount in yen",
        },
    ),
    "dept_matrix": (
        "Account by department matrix per month, restated in the next batch.",
        {"code": "Account code (may carry padding spaces)", "others": "Catch-all department column"},
    ),
    "plan_terms": ("Wide plan per period, branch and item, in thousands of yen.", {"item": "Plan item"}),
    "billing_balances": ("Receivables per office and month, restated each batch.", {}),
    "interest_rates": ("Internal interest per branch, month, category and breakdown.", {"interest_rate": "Monthly rate"}),
    "stock_levels": ("Inventory per branch, department, category and month.", {}),
    "alloc_ratios": ("Allocation ratio per branch, department, category and month; not normalised.", {}),
    "projects": ("Construction-project snapshot, one row per project per batch.", {}),
    "project_billings": ("Billing dates per project, restated each batch.", {}),
}
