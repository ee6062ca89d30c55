"""Lake storage: zones, file formats, file layout and storage audits."""
