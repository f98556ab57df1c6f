-- land_use_stage: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT id, regio_key, datum_key, totale_oppervlakte, totaal_verkeersterrein, spoorterrein, wegverkeersterrein, vliegveld, totaal_bebouwd_terrein, woonterrein, terrein_voor_detailhandel_en_horeca, terrein_voor_openbare_voorzieningen, terrein_voor_sociaal_culturele_voorz, bedrijventerrein, totaal_semi_bebouwd_terrein, stortplaats, wrakkenopslagplaats, begraafplaats, delfstofwinplaats, bouwterrein, semi_verhard_overig_terrein, totaal_recreatieterrein, park_en_plantsoen, sportterrein, volkstuin, dagrecreatief_terrein, verblijfsrecreatief_terrein, totaal_agrarisch_terrein, terrein_voor_glastuinbouw, overig_agrarisch_terrein, totaal_bos_en_open_natuurlijk_terrein, bos, open_droog_natuurlijk_terrein, open_nat_natuurlijk_terrein, totaal_binnenwater, ijsselmeer_markermeer, afgesloten_zeearm, rijn_en_maas, randmeer, spaarbekken, recreatief_binnenwater, binnenwater_voor_delfstofwinning, vloei_en_of_slibveld, overig_binnenwater, totaal_buitenwater, waddenzee_eems_dollard, oosterschelde, westerschelde, noordzee FROM land_stage
