"""Ad click analytics and click fraud detection."""
