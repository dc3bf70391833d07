"""Readers for the shop's tables and option builders for Kafka and JDBC."""
