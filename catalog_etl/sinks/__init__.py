"""Writers: staged JSON, the stored table (insert-or-ignore), reports and spreadsheet exports."""
