-- national_land_use: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT n.regio_key, n.jaar, n.geslacht, n.bevolking_1_januari, l.totale_oppervlakte, l.totaal_verkeersterrein, l.spoorterrein, l.wegverkeersterrein, l.vliegveld, l.totaal_bebouwd_terrein, l.woonterrein, l.terrein_voor_detailhandel_en_horeca, l.terrein_voor_openbare_voorzieningen, l.terrein_voor_sociaal_culturele_voorz, l.bedrijventerrein, l.totaal_semi_bebouwd_terrein, l.stortplaats, l.wrakkenopslagplaats, l.begraafplaats, l.delfstofwinplaats, l.bouwterrein, l.semi_verhard_overig_terrein, l.totaal_recreatieterrein, l.park_en_plantsoen, l.sportterrein, l.volkstuin, l.dagrecreatief_terrein, l.verblijfsrecreatief_terrein, l.totaal_agrarisch_terrein, l.terrein_voor_glastuinbouw, l.overig_agrarisch_terrein, l.totaal_bos_en_open_natuurlijk_terrein, l.bos, l.open_droog_natuurlijk_terrein, l.open_nat_natuurlijk_terrein, l.totaal_binnenwater, l.ijsselmeer_markermeer, l.afgesloten_zeearm, l.rijn_en_maas, l.randmeer, l.spaarbekken, l.recreatief_binnenwater, l.binnenwater_voor_delfstofwinning, l.vloei_en_of_slibveld, l.overig_binnenwater, l.totaal_buitenwater, l.waddenzee_eems_dollard, l.oosterschelde, l.westerschelde, l.noordzee
FROM national_population n JOIN land_fact l ON l.regio_key = n.regio_key AND l.datum_key = n.datum_key
