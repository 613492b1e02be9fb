"""Sources: raw sheet rows, workbook files, landing-folder manifests, column contracts."""
