"""Build warehouse orders, the review sheet and the pick list from the ERP's transfer and sales exports."""
