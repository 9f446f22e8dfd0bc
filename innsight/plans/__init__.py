"""The jobs of the warehouse: operational load, warehouse build, reports and analyses."""
