"""cairn: a layered (bronze, silver, gold) sales warehouse built on Spark.

Raw CRM and ERP extracts are loaded into typed bronze tables, cleaned into
silver tables and published as a star schema (customer and product
dimensions, a sales fact).  Around the load sit data-quality checks,
incremental loads, streaming loads and analytics over the star.

Everything is expressed as DataFrame plans so that Catalyst chooses the
physical strategy; nothing collects table rows to the driver.
"""

__version__ = "0.1.0"
