"""Declared schemas of the raw extracts.

Sources bind to these by position: the n-th column of a file becomes the n-th field here, whatever its
header says. Every field is nullable and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {"BIGINT": T.LongType, "INT": T.IntegerType, "STRING": T.StringType, "DATE": T.DateType,
          "TIMESTAMP_NTZ": T.TimestampNTZType, "DOUBLE": T.DoubleType}


def _schema(spec: str) -> T.StructType:
    """A schema from ``"name TYPE, ..."`` with every field nullable (no session needed)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()](), True))
    return T.StructType(fields)


CRM_CUST_INFO = _schema(
    "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
    "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE")

CRM_PRD_INFO = _schema(
    "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
    "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ")

CRM_SALES_DETAILS = _schema(
    "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, sls_ship_dt INT, "
    "sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT")

ERP_CUST_AZ12 = _schema("cid STRING, bdate DATE, gen STRING")

ERP_LOC_A101 = _schema("cid STRING, cntry STRING")

ERP_PX_CAT_G1V2 = _schema("id STRING, cat STRING, subcat STRING, maintenance STRING")

HR_EMPLOYEES = _schema(
    "emp_id STRING, age INT, age_group STRING, attrition STRING, business_travel STRING, daily_rate INT, "
    "department STRING, distance_from_home INT, education INT, education_field STRING, employee_count INT, "
    "environment_satisfaction INT, gender STRING, hourly_rate INT, job_involvement INT, job_level INT, "
    "job_role STRING, job_satisfaction INT, marital_status STRING, monthly_income INT, salary_slab STRING, "
    "monthly_rate INT, num_companies_worked INT, over18 STRING, over_time STRING, percent_salary_hike INT, "
    "performance_rating INT, relationship_satisfaction INT, standard_hours INT, stock_option_level INT, "
    "total_working_years INT, training_times_last_year INT, work_life_balance INT, years_at_company INT, "
    "years_in_current_role INT, years_since_last_promotion INT, years_with_curr_manager INT")

# The six warehouse sources in load order: CRM first, then ERP.
WAREHOUSE_SOURCES: dict[str, T.StructType] = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

ALL_SOURCES: dict[str, T.StructType] = {**WAREHOUSE_SOURCES, "hr_employees": HR_EMPLOYEES}
