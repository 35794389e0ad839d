"""The eleven warehouse models: three staging views, four facts and four marts."""
