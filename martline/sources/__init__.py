"""Readers: landed tables, API pages, workbooks, XML, archives, text lines and JDBC tables."""
