"""Table-level building blocks; each takes and returns DataFrames and adds no action unless stated."""
