"""Logit models of school choice.

Spark aggregates the data into counts or partial sums of the likelihood. Only model-sized results, such as a
gradient, are collected to the driver.
"""
