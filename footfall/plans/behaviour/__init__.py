"""User behaviour analytics: sessions, funnels, retention, searches, clicks and purchases."""
