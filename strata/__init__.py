"""strata: a PySpark warehouse and analytics library for retail CRM/ERP and HR extracts.

Raw extracts land in a bronze layer, are cleaned into silver, and are modelled into a gold star schema
(customer and product dimensions, a sales fact). On top of the star sit exploratory queries, two reports,
data-quality checks, and an attrition-driver analysis over an employee extract.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark built-ins, so Catalyst plans
the whole query; nothing row-level passes through the Python driver.
"""

__version__ = "0.1.0"
