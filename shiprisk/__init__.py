"""Delivery-promise risk analytics on Spark.

From raw marketplace tables (orders, order lines, payments, buyers, sellers, products and zip
coordinates) the library builds leakage-safe point-in-time features per order, trains and calibrates
a promise-miss classifier, turns scores into an exception queue, backtests handling policies and
monitors prediction quality and drift. Every operator is a DataFrame -> DataFrame function; the
``plans`` package wires them into jobs that read a folder of tables.
"""

__version__ = "0.1.0"
