"""shoplens: PySpark analytics for online-shop data.

Quality checks, an order-item star schema, revenue, return, customer-value and
traffic reports, distribution profiles, dashboard data and streaming jobs, all
as DataFrame functions on Spark's own expressions.
"""
