"""The whole warehouse: daily runs that continue from stored tables, and checks across feeds."""
