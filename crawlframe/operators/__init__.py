"""DataFrame operators: element selection, record extraction, joins, graphs, sketches."""
