"""Every job and report, exposed as a ``(spark, folder)`` function over a folder of raw inputs.

Each function starts from the raw inputs and writes only to a scratch warehouse, so it can be run
independently. ``sql/`` contains the equivalent queries in plain SQL.
"""
